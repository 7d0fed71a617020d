"""What site visits lead to: the monthly shopping funnel and revenue by traffic source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillbook.functions.columns import MONEY, as_timestamp, money, month_start
from tillbook.functions.sql_text import sql_money, sql_month, sql_time

# The steps of the funnel and the event that shows that a visit reached them.
FUNNEL_STEPS = {
    "viewed": "view_product",
    "added_to_cart": "add_to_cart",
    "began_checkout": "begin_checkout",
    "purchased": "purchase",
}


def events_funnel_monthly(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Visits per month of their start, and how many of them reached each step.

    A visit is one session id; repeated rows of visits and events change
    nothing. Steps count by themselves, so a visit that skips one still counts
    in later ones. Events without a known visit are left out. Events are
    reduced to one row per visit before they meet the visits.
    """
    kind = F.col("event_type")
    reached = (
        events.where(kind.isin(*FUNNEL_STEPS.values()))
        .groupBy("session_id")
        .agg(*[F.max(kind == event).alias(step) for step, event in FUNNEL_STEPS.items()])
    )
    visits = (
        sessions.where(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(month_start(F.min("session_start")).alias("month"))
    )
    return (
        visits.join(reached, "session_id", "left")
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("sessions"), *[F.count_if(F.col(step)).alias(step) for step in FUNNEL_STEPS])
        .orderBy("month")
    )


def order_moment(orders: DataFrame) -> Column:
    """The latest time that an order's date allows: an order dated without a time may be of any moment of its day."""
    moment = as_timestamp(orders, "order_date")
    if isinstance(orders.schema["order_date"].dataType, StringType):
        whole_day = F.length(F.trim("order_date")) == len("YYYY-MM-DD")
        moment = F.when(whole_day, moment + F.expr("INTERVAL '0 23:59:59.999999' DAY TO SECOND")).otherwise(moment)
    return moment


def traffic_source_revenue(orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Orders and revenue by the traffic source of the buyer's last visit before the order.

    An order dated without a time takes any visit of its day. Of visits that
    start together the greatest session id counts. Orders without such a
    visit, buyer or date form the row with ``has_visit`` false.

    The visit is looked up among those of the same user and day first; what
    is left is summed per user and day and takes the last visit of an earlier
    day. So even a user with a large share of all orders is spread over days.
    """
    amount = F.coalesce(money("total_amount"), F.lit(0).cast(MONEY))
    bought = orders.select(F.col("user_id").cast("bigint").alias("user_id"), order_moment(orders).alias("moment"), amount.alias("amount"), F.lit(1).alias("orders"))
    datable = F.col("user_id").isNotNull() & F.col("moment").isNotNull()

    visits = sessions.select(
        F.col("user_id").cast("bigint").alias("user_id"),
        F.col("session_start").cast("timestamp_ntz").alias("moment"),
        F.struct("session_start", "session_id", "traffic_source").alias("visit"),
    ).where(datable)
    both = bought.where(datable).unionByName(visits, allowMissingColumns=True).withColumn("day", F.unix_date(F.col("moment").cast("date")))
    same_day = Window.partitionBy("user_id", "day").orderBy("moment").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    per_day = (
        both.withColumn("last", F.max("visit").over(same_day))
        .groupBy("user_id", "day", F.col("last").isNotNull().alias("today"), F.col("last.traffic_source").alias("source"))
        .agg(F.sum("orders").alias("orders"), F.sum("amount").alias("revenue"), F.max("visit").alias("visit"))
    )
    earlier = Window.partitionBy("user_id").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    credited = per_day.withColumn("before", F.max("visit").over(earlier)).where(F.col("orders") > 0).select(
        (F.col("today") | F.col("before").isNotNull()).alias("has_visit"),
        F.when(F.col("today"), F.col("source")).otherwise(F.col("before.traffic_source")).alias("traffic_source"),
        "orders",
        "revenue",
    )
    others = bought.where(~datable).select(
        F.lit(False).alias("has_visit"), F.lit(None).cast("string").alias("traffic_source"), "orders", F.col("amount").alias("revenue")
    )
    return (
        credited.unionByName(others)
        .groupBy("has_visit", "traffic_source")
        .agg(F.sum("orders").cast("bigint").alias("orders"), F.sum("revenue").cast(MONEY).alias("revenue"))
    )


# DuckDB statements over the raw tables that state both results.
_VISITS_WITH = "count(*) FILTER (WHERE session_id IN (SELECT session_id FROM web_events WHERE event_type = '{}')) AS {}"

EVENTS_FUNNEL_MONTHLY_SQL = f"""WITH v AS (
  SELECT session_id, {sql_month('min(session_start)')} AS month FROM web_sessions WHERE session_id IS NOT NULL GROUP BY session_id)
SELECT month, count(*) AS sessions, {', '.join(_VISITS_WITH.format(event, step) for step, event in FUNNEL_STEPS.items())}
FROM v GROUP BY month ORDER BY month"""

TRAFFIC_SOURCE_REVENUE_SQL = f"""WITH o AS (
  SELECT row_number() OVER () AS n, user_id, coalesce({sql_money('total_amount')}, 0) AS amount,
         {sql_time('order_date')} + CASE WHEN length(trim(order_date)) = 10 THEN INTERVAL 86399999999 MICROSECOND ELSE INTERVAL 0 SECOND END AS moment
  FROM shop_orders),
last AS (
  SELECT o.n, s.traffic_source FROM o JOIN web_sessions s ON s.user_id = o.user_id AND s.session_start <= o.moment
  QUALIFY row_number() OVER (PARTITION BY o.n ORDER BY s.session_start DESC, s.session_id DESC) = 1)
SELECT last.n IS NOT NULL AS has_visit, last.traffic_source, count(*) AS orders, CAST(sum(o.amount) AS DECIMAL(18,2)) AS revenue
FROM o LEFT JOIN last ON last.n = o.n GROUP BY 1, 2"""
