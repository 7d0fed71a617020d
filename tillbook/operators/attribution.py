"""Order revenue credited to every traffic source that led buyers to order."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.columns import MONEY, money
from tillbook.operators.visits import order_moment
from tillbook.session import shuffle_partitions

RESULT = "has_visit boolean, traffic_source string, effect double, revenue double"


def source_steps(orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Steps between traffic sources on the way to orders, counted, and the orders' amounts.

    Rows with ``kind`` 'step' say how often a path goes from one source (``known`` false: from its start) to
    the next; ``bought`` tells whether that path ends with an order. The rows of kind 'order' hold the orders
    and amounts with a path (``known``) and without.

    A path is every visit of the buyer up to the order, so all paths of a user are beginnings of one list of
    visits, and a visit lies on as many paths as orders follow it. Paths are therefore counted, never listed:
    first within a user's day, then over days, so that a user with a large share of all rows is spread out.
    """
    buyer = F.col("user_id").cast("bigint").alias("user_id")
    amount = F.coalesce(money("total_amount"), F.lit(0).cast(MONEY)).alias("amount")
    bought = orders.select(buyer, order_moment(orders).alias("moment"), amount, F.lit(1).cast("long").alias("orders"))
    datable = F.col("user_id").isNotNull() & F.col("moment").isNotNull()
    # Fixed numbers of partitions: adaptive execution would merge them into few large ones, whose sorts take much memory.
    width = shuffle_partitions(orders.sparkSession)
    once = sessions.repartition(width, "session_id").groupBy("session_id").agg(F.min(F.struct("user_id", "session_start", "traffic_source")).alias("v"))
    visits = once.select(F.col("v.user_id").cast("bigint").alias("user_id"), F.col("v.session_start").cast("timestamp_ntz").alias("moment"), "session_id", F.col("v.traffic_source").alias("source"))

    both = visits.where(datable).withColumn("orders", F.lit(0).cast("long")).unionByName(bought.where(datable), allowMissingColumns=True)
    is_visit = F.col("session_id").isNotNull()
    both = both.withColumn("day", F.unix_date(F.col("moment").cast("date"))).withColumn("is_visit", is_visit).repartition(width, "user_id", "day")
    day = Window.partitionBy("user_id", "day")
    ahead = F.sum("orders").over(day.orderBy(F.desc("moment")).rangeBetween(Window.unboundedPreceding, Window.currentRow))
    visit = F.struct("moment", "session_id", "source", "ahead")
    before = day.orderBy("moment", F.desc("is_visit"), "session_id").rowsBetween(Window.unboundedPreceding, -1)
    seen = both.withColumn("ahead", ahead).withColumn("last", F.last(F.when(F.col("is_visit"), visit), ignorenulls=True).over(before))
    per_day = seen.groupBy(
        "user_id", "day", "is_visit", "source", (F.col("ahead") > 0).alias("today"),
        F.col("last").isNotNull().alias("known"), F.col("last.source").alias("from"), (F.col("last.ahead") > 0).alias("from_today"),
    ).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("ahead").alias("ahead"), F.sum("orders").alias("orders"), F.sum("amount").alias("amount"),
        F.max(F.when(F.col("is_visit"), F.struct("moment", "session_id", "source"))).alias("visit"),
        F.max(F.when(~F.col("is_visit"), F.col("moment"))).alias("ordered"),
    )

    user = Window.partitionBy("user_id")
    days = user.orderBy("day")
    later = F.coalesce(F.sum("orders").over(days.rangeBetween(1, Window.unboundedFollowing)), F.lit(0))
    linked = (
        per_day.repartition(width, "user_id").withColumn("later", later)
        .withColumn("earlier", F.max("visit").over(days.rangeBetween(Window.unboundedPreceding, -1)))
        .withColumn("ordered", F.max("ordered").over(user))
    )
    bought_after = F.col("today") | (F.col("later") > 0)
    from_bought = F.when(F.col("known"), F.col("from_today")).otherwise(F.col("earlier.moment") <= F.col("ordered"))
    has_from = F.col("known") | F.col("earlier").isNotNull()
    # The first visit after a user's last order opens a path of its own.
    follows = has_from & (bought_after | ~F.coalesce(from_bought, F.lit(False)))
    came_from = F.when(F.col("known"), F.col("from")).otherwise(F.col("earlier.source"))
    times = F.when(bought_after, F.col("ahead") + F.col("rows") * F.col("later")).otherwise(F.col("rows"))
    is_visit, nothing, none_paid = F.col("is_visit"), F.lit(None).cast("string"), F.lit(0).cast(MONEY)
    # Visits and orders are told apart row by row, so the windows above run once for both.
    found = linked.select(
        F.when(is_visit, "step").otherwise("order").alias("kind"), F.when(is_visit, follows).otherwise(has_from).alias("known"),
        F.when(is_visit & follows, came_from).alias("from"), F.when(is_visit, F.col("source")).alias("to"), (~is_visit | bought_after).alias("bought"),
        F.when(is_visit, times).otherwise(F.col("orders")).alias("times"), F.when(is_visit, none_paid).otherwise(F.col("amount")).alias("amount"),
    )
    others = bought.where(~datable).select(
        F.lit("order").alias("kind"), F.lit(False).alias("known"), nothing.alias("from"), nothing.alias("to"), F.lit(True).alias("bought"), F.col("orders").alias("times"), "amount"
    )
    return found.unionByName(others).groupBy("kind", "known", "from", "to", "bought").agg(F.sum("times").alias("times"), F.sum("amount").alias("amount"))


def removal_effects(steps: pd.DataFrame) -> dict[str | None, float]:
    """For every source the share of orders lost without it; ``steps`` are those of kind 'step'.

    The chance of an order from each source solves a linear system with one unknown per source.
    """
    sources = list(dict.fromkeys(None if pd.isna(s) else s for s in steps["to"]))
    place = {s: i for i, s in enumerate(sources)}
    n = len(sources)
    counts, start, orders = np.zeros((n, n)), np.zeros(n), np.zeros(n)
    arrived = np.zeros(n)
    for known, origin, to, bought, times in steps[["known", "from", "to", "bought", "times"]].itertuples(index=False):
        i = place[None if pd.isna(to) else to]
        arrived[i] += times
        orders[i] += times * bought
        if known:
            j = place[None if pd.isna(origin) else origin]
            counts[j, i] += times
            orders[j] -= times * bought
        else:
            start[i] += times
    # Every path that reaches a source leaves it: to another source, to an order or to none.
    chain, order, start = counts / arrived[:, None], orders / arrived, start / start.sum()

    def chance(removed: int | None = None) -> float:
        keep = np.arange(n) != (-1 if removed is None else removed)
        reach = np.linalg.solve(np.eye(keep.sum()) - chain[np.ix_(keep, keep)], order[keep])
        return float(start[keep] @ reach)

    whole = chance()
    return {source: 1 - chance(i) / whole if whole > 0 else 0.0 for i, source in enumerate(sources)}


def _credit(counted: pd.DataFrame) -> pd.DataFrame:
    paid = counted[counted["kind"] == "order"]
    revenue = {known: float(sum(paid.loc[paid["known"] == known, "amount"])) for known in (True, False)}
    steps = counted[counted["kind"] == "step"]
    effects = removal_effects(steps) if len(steps) else {}
    total = sum(effects.values())
    rows = [(True, source, effect, revenue[True] * effect / total if total else 0.0) for source, effect in effects.items()]
    if not paid["known"].all():
        rows.append((False, None, None, revenue[False]))
    return pd.DataFrame(rows, columns=["has_visit", "traffic_source", "effect", "revenue"])


def traffic_source_attribution(orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """(has_visit, traffic_source, effect, revenue): revenue by how many orders would be lost without a source.

    An order's path holds all visits of its buyer up to the order; visits after a user's last order form one
    path without an order. The paths make a Markov chain between sources, where NULL is a source of its own.
    ``effect`` is the share of orders that the chain loses when a source leads nowhere, and the revenue of all
    orders with a path is divided by it. Orders without a visit, buyer or date form the row with ``has_visit``
    false. Guests' visits are left out. One task solves the chain: a table of steps between sources, whose
    size depends on the number of sources alone.
    """
    return source_steps(orders, sessions).groupBy().applyInPandas(_credit, RESULT)
