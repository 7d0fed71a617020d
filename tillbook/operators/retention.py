"""How long customers take to order again, allowing for those who have not come back yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.marts import SQL_AS_OF, _as_of_date
from tillbook.operators.model import FACT_ORDERS_SQL


def customer_retention_curve(fact_orders: DataFrame, as_of=None) -> DataFrame:
    """The Kaplan-Meier curve of returning customers: (days, at_risk, returned, still_away).

    A customer returned after the days between their first two order days; a second order on the same day is no
    return. One with a single order day is still away after the days up to ``as_of`` (default today); later orders
    don't count. A row stands for each number of days after which someone returned: ``at_risk`` customers were
    followed for at least as long, and ``still_away`` is the estimated share that takes longer. Orders without a
    customer or a date are left out.
    """
    until = _as_of_date(as_of)
    days = fact_orders.select("user_id", F.col("order_date").cast("date").alias("day")).where(F.col("user_id").isNotNull() & (F.col("day") <= until))
    # Only the first two days of a customer leave a task, however many orders they placed.
    place = F.row_number().over(Window.partitionBy("user_id").orderBy("day"))
    firsts = days.distinct().withColumn("place", place).where("place <= 2").groupBy("user_id").agg(F.min("day").alias("first"), F.max("day").alias("second"))
    came_back = F.col("second") > F.col("first")
    spans = firsts.select(F.datediff(F.when(came_back, F.col("second")).otherwise(until), "first").alias("days"), came_back.alias("came_back"))
    # From here on there is one row per number of days.
    per_day = spans.groupBy("days").agg(F.count(F.lit(1)).alias("customers"), F.count_if("came_back").alias("returned"))
    at_risk = F.sum("customers").over(Window.orderBy(F.desc("days")))
    steps = per_day.withColumn("at_risk", at_risk).where("returned > 0")
    left = F.product(1 - F.col("returned") / F.col("at_risk")).over(Window.orderBy("days").rowsBetween(Window.unboundedPreceding, 0))
    return steps.select("days", "at_risk", "returned", left.alias("still_away"))


# The curve as a DuckDB statement over the raw tables.
CUSTOMER_RETENTION_CURVE_SQL = f"""WITH d AS (
  SELECT DISTINCT user_id, CAST(order_date AS DATE) AS day FROM ({FACT_ORDERS_SQL}) WHERE user_id IS NOT NULL AND CAST(order_date AS DATE) <= {SQL_AS_OF}),
f AS (SELECT user_id, min(day) AS first FROM d GROUP BY user_id),
s AS (SELECT f.user_id, f.first, min(d.day) AS second FROM f LEFT JOIN d ON d.user_id = f.user_id AND d.day > f.first GROUP BY ALL),
t AS (SELECT CAST(date_diff('day', first, coalesce(second, {SQL_AS_OF})) AS INTEGER) AS days, second IS NOT NULL AS back FROM s),
r AS (
  SELECT days, (SELECT count(*) FROM t u WHERE u.days >= t.days) AS at_risk, count(*) FILTER (WHERE back) AS returned FROM t GROUP BY days)
SELECT days, at_risk, returned, product(1 - returned / at_risk) OVER (ORDER BY days) AS still_away FROM r WHERE returned > 0"""
