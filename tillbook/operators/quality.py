"""Quality checks over the clean layer and the stored marts.

Each check returns rows only when something is wrong. Checks take the
*stored* mart as input; recomputing the mart inside a check would hide a
stale mart.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import MONEY, as_timestamp, month_start
from tillbook.functions.sql_text import sql_month, sql_time
from tillbook.operators.marts import (
    CUSTOMER_SUMMARY_SQL,
    ORDER_FACTS_SQL,
    PRODUCT_UNITS_SQL,
    SELLER_UNITS_SQL,
    TOPLINE_MONTHLY_SQL,
)
from tillbook.operators.model import FACT_ORDERS_SQL


def check_critical_nulls(orders: DataFrame) -> DataFrame:
    """Rows with a missing order time and rows with a missing amount, when any.

    Reads the clean orders before any amount is filled: the order time is
    parsed (unparsable text counts as missing) and a NaN amount is missing.
    """
    amount = F.col("total_amount").cast("double")
    counts = orders.agg(
        F.count_if(as_timestamp(orders, "order_date").isNull()).alias("d"),
        F.count_if(amount.isNull() | F.isnan(amount)).alias("a"),
    )
    rows = counts.select(
        F.explode(
            F.array(
                F.struct(F.lit("orders.order_date nulls").alias("check"), F.col("d").alias("cnt")),
                F.struct(F.lit("orders.total_amount nulls").alias("check"), F.col("a").alias("cnt")),
            )
        ).alias("e")
    ).select("e.check", F.col("e.cnt").cast("bigint").alias("cnt"))
    return rows.where(F.col("cnt") > 0)


def duplicate_keys(mart: DataFrame, key: str, check: str) -> DataFrame:
    """Key values occurring more than once in one mart (NULL keys form one group)."""
    return (
        mart.groupBy(key)
        .agg(F.count(F.lit(1)).alias("cnt"))
        .where(F.col("cnt") > 1)
        .select(F.lit(check).alias("check"), F.col(key).cast("string").alias("key_value"), "cnt")
    )


def check_duplicate_keys(
    order_facts: DataFrame, product_units: DataFrame, seller_units: DataFrame, customer_summary: DataFrame
) -> DataFrame:
    """Repeated keys in the order, product, seller and customer marts."""
    parts = [
        duplicate_keys(order_facts, "order_id", "order_facts dup order_id"),
        duplicate_keys(product_units, "product_id", "product_units dup product_id"),
        duplicate_keys(seller_units, "seller_id", "seller_units dup seller_id"),
        duplicate_keys(customer_summary, "user_id", "customer_summary dup user_id"),
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def check_monthly_revenue(topline: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Months whose stored revenue differs from revenue recomputed from the order fact.

    Months present on one side only are not reported; a NULL month never matches.
    """
    recomputed = (
        fact_orders.select(month_start("order_date").alias("month"), "total_amount")
        .where(F.col("month").isNotNull())
        .groupBy("month")
        .agg(F.sum("total_amount").cast(MONEY).alias("revenue_orders"))
    )
    stored = topline.select("month", F.col("revenue").cast(MONEY).alias("revenue_view"))
    return (
        stored.join(recomputed, "month", "inner")
        .where(F.col("revenue_view") != F.col("revenue_orders"))
        .select(
            "month",
            "revenue_view",
            "revenue_orders",
            (F.col("revenue_view") - F.col("revenue_orders")).cast(MONEY).alias("diff"),
        )
        .orderBy("month")
    )


def check_product_units(product_units: DataFrame, items: DataFrame) -> DataFrame:
    """Products whose stored units differ from the units in all clean order lines.

    Lines without an order, repeated order rows and NULL quantities (0 in the
    mart) all show up here. Largest difference first.
    """
    raw_units = items.groupBy(F.col("product_id").cast("bigint").alias("product_id")).agg(
        F.sum(F.col("quantity").cast("bigint")).alias("units_in_items")
    )
    stored = product_units.select("product_id", F.col("units_sold").cast("bigint").alias("units_in_view"))
    joined = stored.join(raw_units, "product_id", "inner").where(
        F.col("units_in_view").isNotNull()
        & F.col("units_in_items").isNotNull()
        & (F.col("units_in_view") != F.col("units_in_items"))
    )
    return joined.select(
        "product_id",
        "units_in_view",
        "units_in_items",
        (F.col("units_in_view") - F.col("units_in_items")).alias("diff"),
    ).orderBy(F.col("diff").desc(), "product_id")


def check_month_count(topline: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """One row when the stored monthly mart's row count differs from the distinct order months."""
    in_view = topline.agg(F.count(F.lit(1)).alias("months_in_view"))
    in_orders = fact_orders.agg(
        F.count_distinct(month_start("order_date")).alias("months_in_orders")
    )
    return (
        in_view.crossJoin(in_orders)
        .where(F.col("months_in_view") != F.col("months_in_orders"))
        .select(
            F.lit("topline_monthly vs fact_orders count mismatch").alias("check"),
            "months_in_view",
            "months_in_orders",
        )
    )


def all_checks(stored: dict[str, DataFrame], orders: DataFrame, items: DataFrame, fact_orders: DataFrame) -> dict[str, DataFrame]:
    """Every check over clean orders and lines, the order fact and the stored marts, by name."""
    keyed = [stored[name] for name in ("order_facts", "product_units", "seller_units", "customer_summary")]
    return {
        "check_critical_nulls": check_critical_nulls(orders),
        "check_duplicate_keys": check_duplicate_keys(*keyed),
        "check_monthly_revenue": check_monthly_revenue(stored["topline_monthly"], fact_orders),
        "check_product_units": check_product_units(stored["product_units"], items),
        "check_month_count": check_month_count(stored["topline_monthly"], fact_orders),
    }


def revenue_consistency(orders: DataFrame, items: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Order revenue against line totals x quantity, and whether they agree within ``tolerance``.

    ``items_revenue`` multiplies ``line_total`` by ``quantity`` although a
    line total normally already includes the quantity; the formula is kept
    so the verdict stays comparable with earlier reports, and the plain sum
    of ``line_total`` is returned next to it.
    """
    amount = F.col("total_amount").cast("double")
    order_rev = orders.agg(F.sum(F.when(~F.isnan(amount), amount)).alias("order_revenue"))
    line_total = F.col("line_total").cast("double")
    quantity = F.col("quantity").cast("double")
    item_rev = items.agg(
        F.sum(line_total * quantity).alias("items_revenue"),
        F.sum(line_total).alias("line_total_sum"),
    )
    o, i = F.col("order_revenue"), F.col("items_revenue")
    inconsistent = (
        o.isNotNull() & i.isNotNull() & (o != 0) & (i != 0) & (F.abs(o - i) > F.lit(tolerance) * o)
    )
    return order_rev.crossJoin(item_rev).select(
        "order_revenue", "items_revenue", "line_total_sum", (~inconsistent).alias("consistent")
    )


def grain_violations(mart: DataFrame, keys: list[str]) -> DataFrame:
    """Key values (with no NULL part) that occur on more than one mart row, with their count."""
    return (
        mart.dropna(subset=keys)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("cnt"))
        .where(F.col("cnt") > 1)
    )


class GrainViolation(Exception):
    """Raised when a mart may not be published because a key repeats."""


def enforce_mart_grain(mart: DataFrame, keys: list[str]) -> DataFrame:
    """Raise ``GrainViolation`` if any key repeats; otherwise return the mart unchanged."""
    if grain_violations(mart, keys).limit(1).count() > 0:
        raise GrainViolation(f"repeated key {keys}")
    return mart


# The grain (unique key) of every stored mart.
MART_KEYS = {
    "topline_monthly": ["month"],
    "order_facts": ["order_id"],
    "product_units": ["product_id"],
    "seller_units": ["seller_id"],
    "customer_summary": ["user_id"],
    "cohorts_monthly": ["cohort_month", "order_month"],
    "product_est_revenue": ["product_id"],
    "dim_date": ["dt"],
}


# DuckDB statements over the raw tables that state each check on freshly built marts.
CHECK_CRITICAL_NULLS_SQL = f"""WITH c AS (
  SELECT 'orders.order_date nulls' AS "check", count(*) FILTER (WHERE {sql_time('order_date')} IS NULL) AS cnt FROM shop_orders
  UNION ALL
  SELECT 'orders.total_amount nulls', count(*) FILTER (WHERE total_amount IS NULL OR isnan(total_amount)) FROM shop_orders)
SELECT "check", CAST(cnt AS BIGINT) AS cnt FROM c WHERE cnt > 0"""


def _dups_sql(mart_sql: str, key: str, check: str) -> str:
    return (
        f"SELECT '{check}' AS \"check\", CAST({key} AS VARCHAR) AS key_value, count(*) AS cnt "
        f"FROM ({mart_sql}) GROUP BY {key} HAVING count(*) > 1"
    )


CHECK_DUPLICATE_KEYS_SQL = "\nUNION ALL\n".join(
    [
        _dups_sql(ORDER_FACTS_SQL, "order_id", "order_facts dup order_id"),
        _dups_sql(PRODUCT_UNITS_SQL, "product_id", "product_units dup product_id"),
        _dups_sql(SELLER_UNITS_SQL, "seller_id", "seller_units dup seller_id"),
        _dups_sql(CUSTOMER_SUMMARY_SQL, "user_id", "customer_summary dup user_id"),
    ]
)

CHECK_MONTHLY_REVENUE_SQL = f"""WITH t AS ({TOPLINE_MONTHLY_SQL}), fo AS ({FACT_ORDERS_SQL}),
r AS (SELECT {sql_month('order_date')} AS month, CAST(sum(total_amount) AS DECIMAL(18,2)) AS revenue_orders
      FROM fo WHERE order_date IS NOT NULL GROUP BY 1)
SELECT t.month, t.revenue AS revenue_view, r.revenue_orders, CAST(t.revenue - r.revenue_orders AS DECIMAL(18,2)) AS diff
FROM t JOIN r ON t.month = r.month WHERE t.revenue <> r.revenue_orders ORDER BY 1"""

CHECK_PRODUCT_UNITS_SQL = f"""WITH pu AS ({PRODUCT_UNITS_SQL}),
i AS (SELECT product_id, CAST(sum(quantity) AS BIGINT) AS units_in_items FROM order_items GROUP BY product_id)
SELECT pu.product_id, pu.units_sold AS units_in_view, i.units_in_items, pu.units_sold - i.units_in_items AS diff
FROM pu JOIN i ON pu.product_id = i.product_id
WHERE pu.units_sold IS NOT NULL AND i.units_in_items IS NOT NULL AND pu.units_sold <> i.units_in_items
ORDER BY diff DESC, product_id"""

CHECK_MONTH_COUNT_SQL = f"""WITH a AS (SELECT count(*) AS months_in_view FROM ({TOPLINE_MONTHLY_SQL})),
b AS (SELECT count(DISTINCT {sql_month('order_date')}) AS months_in_orders FROM ({FACT_ORDERS_SQL}))
SELECT 'topline_monthly vs fact_orders count mismatch' AS "check", months_in_view, months_in_orders
FROM a CROSS JOIN b WHERE months_in_view <> months_in_orders"""

REVENUE_CONSISTENCY_SQL = """WITH o AS (SELECT sum(CASE WHEN NOT isnan(total_amount) THEN total_amount END) AS order_revenue FROM shop_orders),
i AS (SELECT sum(line_total * quantity) AS items_revenue, sum(line_total) AS line_total_sum FROM order_items)
SELECT order_revenue, items_revenue, line_total_sum,
  NOT coalesce(order_revenue IS NOT NULL AND items_revenue IS NOT NULL AND order_revenue <> 0 AND items_revenue <> 0
               AND abs(order_revenue - items_revenue) > 0.05 * order_revenue, false) AS consistent
FROM o CROSS JOIN i"""

ENFORCE_MART_GRAIN_SQL = f"""SELECT order_id, count(*) AS cnt FROM ({ORDER_FACTS_SQL})
WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1"""

QUALITY_CHECK_RUN_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS \"check\", count(*) AS violations FROM ({sql}) HAVING count(*) > 0"
    for name, sql in [
        ("check_critical_nulls", CHECK_CRITICAL_NULLS_SQL),
        ("check_duplicate_keys", CHECK_DUPLICATE_KEYS_SQL),
        ("check_monthly_revenue", CHECK_MONTHLY_REVENUE_SQL),
        ("check_product_units", CHECK_PRODUCT_UNITS_SQL),
        ("check_month_count", CHECK_MONTH_COUNT_SQL),
    ]
)
