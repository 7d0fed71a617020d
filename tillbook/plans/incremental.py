"""Keeping the stored marts up to date as loads of orders and lines arrive, at the cost of what a load touches.

A load is recorded once, with its rows and with the version of every mart that was published before it. Marts
are brought up to date from these versions, not from whatever is published at the moment, so a refresh that
stopped part way can be run again and gives the same marts and the same report. Readers see each mart wholly
old or wholly new.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.columns import month_start
from tillbook.operators import marts as M
from tillbook.operators.model import fact_items, fact_orders
from tillbook.plans.warehouse import MART_NAMES, database_location, mart_queries, publish, store_joined, write_version
from tillbook.session import remove_folder
from tillbook.sources.catalog import ensure_database, quote

#: The catalog table that records loads: the folders of their rows and the marts' versions before them.
LOADS = "mart_loads"


@dataclass
class Change:
    """What a load changes in a mart: rows that stay, rows that go, and the rows that take their place."""

    kept: DataFrame
    replaced: DataFrame
    computed: DataFrame


def _only(rows: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows of ``rows`` whose values stand in ``keys``, NULL included, or with 'left_anti' the others."""
    same = reduce(lambda a, b: a & b, (rows[c].eqNullSafe(keys[c]) for c in keys.columns))
    return rows.join(keys, same, how)


def _recomputed(base: DataFrame, keys: DataFrame, computed: DataFrame) -> Change:
    return Change(_only(base, keys, "left_anti"), _only(base, keys), computed.select(base.columns))


class _Load:
    """The facts of all loads, those of the newest, and the keys that it touches."""

    def __init__(self, all_orders: DataFrame, all_items: DataFrame, orders: DataFrame, items: DataFrame, products: DataFrame, sellers: DataFrame, as_of) -> None:
        self.orders, self.items = fact_orders(all_orders), fact_items(all_items, products)
        self.new_orders, self.new_items = fact_orders(orders), fact_items(items, products)
        self.earlier_orders, self.products, self.sellers, self.as_of = None, products, sellers, as_of
        self.order_ids = self.new_orders.select("order_id").unionByName(self.new_items.select("order_id")).distinct()

    def product_ids(self) -> DataFrame:
        """Products on any line of an order that the load touches."""
        return _only(self.items, self.order_ids).select("product_id").distinct()

    def topline_monthly(self, base: DataFrame) -> Change:
        month = self.orders.withColumn("month", month_start("order_date"))
        months = _only(month, self.order_ids).select("month").distinct()
        orders = _only(month, months).drop("month")
        return _recomputed(base, months, M.topline_monthly(orders, _only(self.items, orders.select("order_id").distinct())))

    def order_facts(self, base: DataFrame) -> Change:
        return _recomputed(base, self.order_ids, M.order_facts(_only(self.orders, self.order_ids), _only(self.items, self.order_ids)))

    def product_units(self, base: DataFrame) -> Change:
        ids = self.product_ids()
        return _recomputed(base, ids, M.product_units(self.orders, _only(self.items, ids), self.products))

    def seller_units(self, base: DataFrame) -> Change:
        known = self.products.select(F.col("product_id").cast("bigint").alias("product_id"), F.col("seller_id").cast("bigint").alias("seller_id"))
        ids = _only(known, self.product_ids()).select("seller_id").distinct()
        products = _only(self.products, ids)
        return _recomputed(base, ids, M.seller_units(self.orders, self.items, products, self.sellers))

    def customer_summary(self, base: DataFrame) -> Change:
        ids = self.new_orders.select("user_id").distinct()
        return _recomputed(base, ids, M.customer_summary(_only(self.orders, ids), self.as_of))

    def cohorts_monthly(self, base: DataFrame) -> Change:
        """A customer counts in cells of their own, so each touched customer leaves the old ones and enters the new."""
        ids, cell = self.new_orders.select("user_id").distinct(), ["cohort_month", "order_month"]
        before = M.cohorts_monthly(_only(self.earlier_orders, ids)).withColumn("users", -F.col("users"))
        moved = before.unionByName(M.cohorts_monthly(_only(self.orders, ids))).groupBy(*cell).agg(F.sum("users").alias("users")).where("users <> 0")
        replaced = _only(base, moved.select(cell))
        counted = replaced.unionByName(moved).groupBy(*cell).agg(F.sum("users").alias("users")).where("users > 0")
        return Change(_only(base, moved.select(cell), "left_anti"), replaced, counted)

    def product_est_revenue(self, base: DataFrame) -> Change:
        ids = self.new_items.select("product_id").distinct()
        return _recomputed(base, ids, M.product_est_revenue(_only(self.items, ids), self.products))

    def dim_date(self, base: DataFrame) -> Change:
        """The calendar only grows, so the days before and after the old one are new."""
        days = self.new_orders.select(F.col("order_date").cast("date").alias("order_date")).unionByName(base.select(F.col("dt").alias("order_date")))
        return Change(base, base.limit(0), M.dim_date(days).join(base.select("dt"), "dt", "left_anti"))


def _recorded(spark: SparkSession, database: str) -> list:
    """All loads in order of arrival: (number, load, as_of, orders, items, bases)."""
    return spark.table(f"{quote(database)}.{LOADS}").orderBy("number").collect()


def _store_rows(spark: SparkSession, database: str, orders: DataFrame, items: DataFrame) -> list[str]:
    """Store the orders and lines of a load and return their folders."""
    root = database_location(spark, database)
    return [write_version(spark, rows, root, f"load_{name}")[0] for name, rows in (("orders", orders), ("items", items))]


def _record(spark: SparkSession, database: str, number: int, load: str, as_of, paths: list[str], bases: dict[str, str]) -> None:
    """Store, in one step, that a load exists whose rows lie in ``paths``."""
    row = spark.createDataFrame([(number, load, as_of, *paths, bases)], "number int, load string, as_of string, orders string, items string, bases map<string, string>")
    row.coalesce(1).write.mode("append").format("parquet").saveAsTable(f"{quote(database)}.{LOADS}")


def _version(spark: SparkSession, database: str, mart: str) -> str:
    """The folder of the published version of a mart."""
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {quote(database)}.{quote(mart)}").where("col_name = 'Location'")
    return described.first()["data_type"]


def first_load(spark: SparkSession, clean: dict[str, DataFrame], database: str, as_of: str, load: str = "first", location: str | None = None) -> None:
    """Store all eight marts over the first orders and lines, order facts too if order ids repeat.

    ``clean`` holds shop_orders, order_items, products and sellers. Recency stays as of ``as_of`` in later loads.
    """
    ensure_database(spark, database, location)
    root = database_location(spark, database)
    paths = _store_rows(spark, database, clean["shop_orders"], clean["order_items"])
    # Every mart reads the stored rows, so that whatever the load is made from is worked out once.
    stored = clean | {name: spark.read.parquet(path) for name, path in zip(("shop_orders", "order_items"), paths, strict=True)}
    joined = store_joined(spark, stored, root)
    for mart, query in mart_queries(stored, as_of, joined).items():
        publish(spark, database, mart, write_version(spark, query, root, mart)[0])
    for folder in joined.folders:
        remove_folder(spark, folder)
    _record(spark, database, 0, load, as_of, paths, {})


def refresh_with_load(
    spark: SparkSession, database: str, load: str, orders: DataFrame, items: DataFrame, products: DataFrame, sellers: DataFrame,
    publish_mart: Callable[[SparkSession, str, str, str], None] = publish,
) -> DataFrame:
    """(mart, rows, added, removed): bring all marts up to date with more orders and lines.

    Late rows, repeated orders and lines of earlier orders are fine. Only months, orders, products, sellers and
    customers that the load touches are computed again. ``added`` and ``removed`` compare whole rows with the marts
    before the load. ``load`` names it: running the newest load again finishes or repeats the refresh with the rows
    recorded the first time, and counts nothing twice; an older one raises ``ValueError``. ``products`` and
    ``sellers`` must be those of the first load.
    """
    known = _recorded(spark, database)
    if load in [r["load"] for r in known[:-1]]:
        raise ValueError(f"load {load} was followed by others")
    if load != known[-1]["load"]:
        bases = {mart: _version(spark, database, mart) for mart in MART_NAMES}
        _record(spark, database, known[-1]["number"] + 1, load, known[0]["as_of"], _store_rows(spark, database, orders, items), bases)
        known = _recorded(spark, database)
    newest, root = known[-1], database_location(spark, database)
    if not newest["bases"]:
        raise ValueError(f"load {load} is the first one")
    rows = {name: [spark.read.parquet(r[name]) for r in known] for name in ("orders", "items")}
    whole = {name: reduce(DataFrame.unionByName, parts) for name, parts in rows.items()}
    facts = _Load(whole["orders"], whole["items"], rows["orders"][-1], rows["items"][-1], products, sellers, newest["as_of"])
    facts.earlier_orders = fact_orders(reduce(DataFrame.unionByName, rows["orders"][:-1]))
    # What several marts need is worked out and stored once.
    sums, facts.items = write_version(spark, M.line_sums(facts.items), root, "line_sums")
    ids, facts.order_ids = write_version(spark, facts.order_ids, root, "order_ids")
    report = []
    for mart in MART_NAMES:
        change: Change = getattr(facts, mart)(spark.read.parquet(newest["bases"][mart]))
        changes, computed = write_version(spark, change.computed, root, f"{mart}_changes")
        added, removed = computed.exceptAll(change.replaced).count(), change.replaced.exceptAll(computed).count()
        path, stored = write_version(spark, change.kept.unionByName(computed), root, mart)
        remove_folder(spark, changes)
        publish_mart(spark, database, mart, path)
        report.append((mart, stored.count(), added, removed))
    for folder in (sums, ids):
        remove_folder(spark, folder)
    return spark.createDataFrame(report, "mart string, rows bigint, added bigint, removed bigint")
