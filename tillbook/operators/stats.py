"""Exploratory statistics: the tables behind the sales report's charts.

Every statistic is a distributed aggregate returning a small DataFrame.
Histograms share one binning function; rankings use ``orderBy(...).limit(n)``,
which Spark runs as a per-partition top-k followed by a tiny merge.
"""

from __future__ import annotations

import datetime as _dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.binning import equal_width_histogram
from tillbook.functions.columns import as_timestamp, finite_or_null, month_start
from tillbook.functions.quantiles import exact_percentiles
from tillbook.functions.sql_text import histogram_sql, sql_month, sql_time
from tillbook.operators.cleaning import fill_product_stock


def _amounts(orders: DataFrame) -> DataFrame:
    """Non-missing order amounts as column ``v`` (repeats count)."""
    v = finite_or_null("total_amount")
    return orders.select(v.alias("v")).where(F.col("v").isNotNull())


def order_value_histogram(orders: DataFrame, bins: int = 40) -> DataFrame:
    """Order amounts counted in ``bins`` equal-width bins between min and max."""
    return equal_width_histogram(_amounts(orders), "v", bins, "orders")


def order_value_density(orders: DataFrame, points: int = 200, bins: int = 40) -> DataFrame:
    """Gaussian kernel density of order amounts on a grid over the histogram range.

    Bandwidth is the sample standard deviation times n^(-1/5). The density is
    summed over *distinct* amounts weighted by their count, against a grid of
    ``points`` values broadcast to every task, so the work is distinct
    amounts x grid points and spreads over the cluster.
    """
    values = _amounts(orders)
    stats = values.agg(
        F.count(F.lit(1)).alias("n"),
        F.stddev_samp("v").alias("s"),
        F.min("v").alias("lo"),
        F.max("v").alias("hi"),
    ).where((F.col("n") >= 2) & (F.col("hi") > F.col("lo")) & (F.col("s") > 0))
    stats = stats.withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    spark = orders.sparkSession
    step = (F.col("hi") - F.col("lo")) / F.lit(float(points - 1))
    grid = (
        spark.range(points)
        .select(F.col("id").cast("int").alias("point"))
        .crossJoin(F.broadcast(stats))
        .select("point", (F.col("lo") + F.col("point") * step).alias("x"), "n", "h", "lo", "hi")
    )
    weighted = values.groupBy("v").agg(F.count(F.lit(1)).alias("c"))
    z = (F.col("x") - F.col("v")) / F.col("h")
    kernel_sums = (
        weighted.crossJoin(F.broadcast(grid.select("point", "x", "h")))
        .groupBy("point")
        .agg(F.sum(F.col("c") * F.exp(-(z * z) / 2)).alias("k"))
    )
    density = F.col("k") / (F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi)))
    return (
        grid.join(kernel_sums, "point", "left")
        .select(
            "point",
            "x",
            density.alias("density"),
            (density * F.col("n") * (F.col("hi") - F.col("lo")) / F.lit(float(bins))).alias("expected_orders"),
        )
        .orderBy("point")
    )


def _dated_amounts(orders: DataFrame) -> DataFrame:
    return orders.select(
        month_start(as_timestamp(orders, "order_date")).alias("month"),
        finite_or_null("total_amount").alias("amount"),
    ).where(F.col("month").isNotNull())


def monthly_revenue_aov(orders: DataFrame, through=_dt.date(2025, 7, 1)) -> DataFrame:
    """Revenue, count of paid orders and average order value per month up to ``through``.

    Orders with a missing amount are not counted as orders here, unlike the
    monthly topline mart.
    """
    cutoff = F.lit(str(through)[:10]).cast("date")
    return (
        _dated_amounts(orders)
        .where(F.col("month") <= cutoff)
        .groupBy("month")
        .agg(
            F.coalesce(F.sum("amount"), F.lit(0.0)).alias("revenue"),
            F.count("amount").alias("orders_cnt"),
        )
        .withColumn("aov", F.when(F.col("orders_cnt") > 0, F.col("revenue") / F.col("orders_cnt")))
        .orderBy("month")
    )


def monthly_revenue(orders: DataFrame) -> DataFrame:
    """Revenue per calendar month over all months with dated orders, no cutoff."""
    return (
        _dated_amounts(orders)
        .groupBy("month")
        .agg(F.coalesce(F.sum("amount"), F.lit(0.0)).alias("revenue"))
        .orderBy("month")
    )


def _ranked(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """First ``n`` rows in ``order`` with ``rank`` 1..n (the window sees only n rows)."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_products_by_name(items: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` product names by units ordered; products sharing a name are merged."""
    named = items.select("product_id", "quantity").join(
        products.select("product_id", "product_name"), "product_id", "inner"
    )
    totals = named.groupBy("product_name").agg(F.sum("quantity").cast("bigint").alias("total_quantity"))
    order = [F.col("total_quantity").desc_nulls_first(), F.col("product_name").asc_nulls_last()]
    return _ranked(totals, order, n).select("rank", "product_name", "total_quantity")


def top_sellers_by_name(items: DataFrame, products: DataFrame, sellers: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` seller names by units of their products ordered."""
    lines = items.select("product_id", "quantity").join(
        products.select("product_id", "seller_id"), "product_id", "inner"
    )
    named = lines.join(sellers.select("seller_id", "seller_name"), "seller_id", "inner")
    totals = named.groupBy("seller_name").agg(F.sum("quantity").cast("bigint").alias("total_quantity"))
    order = [F.col("total_quantity").desc_nulls_first(), F.col("seller_name").asc_nulls_last()]
    return _ranked(totals, order, n).select("rank", "seller_name", "total_quantity")


def top_products_by_id(items: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` product ids with most units, then named; unknown ids are dropped, not replaced."""
    totals = (
        items.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("total_quantity"))
    )
    top = totals.orderBy(F.col("total_quantity").desc(), F.col("product_id").asc()).limit(n)
    return top.join(products.select("product_id", "product_name"), "product_id", "inner").select(
        "product_id", "product_name", "total_quantity"
    ).orderBy(F.col("total_quantity").desc(), "product_id")


def top_sellers_by_id(items: DataFrame, products: DataFrame, sellers: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` seller ids (of the products) with most units, with their clean details."""
    lines = items.select("product_id", "quantity").join(
        products.select("product_id", "seller_id"), "product_id", "inner"
    )
    totals = (
        lines.where(F.col("seller_id").isNotNull())
        .groupBy("seller_id")
        .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("total_quantity"))
    )
    top = totals.orderBy(F.col("total_quantity").desc(), F.col("seller_id").asc()).limit(n)
    location = (
        F.coalesce(F.col("location").cast("string"), F.lit("unknown"))
        if "location" in sellers.columns
        else F.lit("unknown")
    )
    details = sellers.select(
        "seller_id",
        "seller_name",
        location.alias("location"),
        F.col("rating").cast("double").alias("rating"),
        "city",
        as_timestamp(sellers, "join_date").alias("join_date"),
    )
    return top.join(details, "seller_id", "inner").select(
        "seller_id", "seller_name", "location", "rating", "city", "join_date", "total_quantity"
    ).orderBy(F.col("total_quantity").desc(), "seller_id")


def orders_per_user_histogram(orders: DataFrame, bins: int = 30) -> DataFrame:
    """Customers binned by how many order rows they have (NULL users left out)."""
    per_user = (
        orders.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("c"))
    )
    return equal_width_histogram(per_user, "c", bins, "users")


def _describe(df: DataFrame, name: str, value: Column, approx_accuracy: int | None) -> DataFrame:
    v = value.cast("double")
    values = df.select(v.alias("v")).where(F.col("v").isNotNull())
    moments = values.agg(
        F.count(F.lit(1)).alias("count"), F.avg("v").alias("mean"), F.min("v").alias("min"), F.max("v").alias("max")
    )
    if approx_accuracy is None:
        median = exact_percentiles(values, "v", {"median": 0.5})
    else:
        median = values.agg(F.percentile_approx("v", 0.5, approx_accuracy).cast("double").alias("median"))
    return moments.crossJoin(median).select(
        F.lit(name).alias("column_name"), "count", "mean", "median", "min", "max"
    )


def product_stats(products: DataFrame, approx_accuracy: int | None = None) -> DataFrame:
    """Count, mean, median, min and max of stock_quantity (NULL as 0) and price (NULL left out).

    The median is exact by default (see ``tillbook.functions.quantiles``);
    pass ``approx_accuracy`` for a percentile sketch with rank error about
    1/accuracy instead.
    """
    clean = fill_product_stock(products)
    return _describe(clean, "stock_quantity", F.col("stock_quantity"), approx_accuracy).unionByName(
        _describe(clean, "price", F.col("price"), approx_accuracy)
    )


def order_value_stats(orders: DataFrame, approx_accuracy: int | None = None) -> DataFrame:
    """Mean, median and 99th percentile of order amounts, to 2 decimals.

    Exact percentiles interpolate linearly at position (n - 1) * p and are
    computed without gathering the values in one task. With
    ``approx_accuracy`` they come from a mergeable sketch whose rank error is
    about 1/accuracy, and only the mean stays exact.
    """
    values = _amounts(orders)
    mean = values.agg(F.avg("v").alias("mean"))
    if approx_accuracy is None:
        pct = exact_percentiles(values, "v", {"median": 0.5, "p99": 0.99})
    else:
        pct = values.agg(F.percentile_approx("v", [0.5, 0.99], approx_accuracy).alias("p")).select(
            F.col("p")[0].cast("double").alias("median"), F.col("p")[1].cast("double").alias("p99")
        )
    # A sketch returns amounts that occur; only interpolated percentiles are rounded.
    shown = [F.col(c) if approx_accuracy else F.round(c, 2).alias(c) for c in ("median", "p99")]
    return mean.crossJoin(pct).select(F.round("mean", 2).alias("mean"), *shown)


# DuckDB statements over the raw tables that state each statistic.
_AMOUNTS_SQL = "SELECT total_amount AS v FROM shop_orders WHERE total_amount IS NOT NULL AND NOT isnan(total_amount)"
_DATED_AMOUNTS_SQL = (
    f"SELECT {sql_month(sql_time('order_date'))} AS month, "
    "CASE WHEN NOT isnan(total_amount) THEN total_amount END AS amount FROM shop_orders"
)

ORDER_VALUE_HISTOGRAM_SQL = histogram_sql(_AMOUNTS_SQL, 40, "orders")

ORDER_VALUE_DENSITY_SQL = f"""WITH v AS ({_AMOUNTS_SQL}),
s AS (SELECT count(*) AS n, stddev_samp(v) AS sd, min(v) AS lo, max(v) AS hi FROM v),
p AS (SELECT n, sd * pow(n, -0.2) AS h, lo, hi FROM s WHERE n >= 2 AND hi > lo AND sd > 0),
g AS (SELECT CAST(range AS INTEGER) AS point, lo + range * (hi - lo) / 199.0 AS x, n, h, lo, hi FROM range(200) CROSS JOIN p),
k AS (SELECT g.point, sum(exp(-pow((g.x - v.v) / g.h, 2) / 2)) AS ks FROM g CROSS JOIN v GROUP BY g.point)
SELECT g.point, g.x, k.ks / (g.n * g.h * sqrt(2 * pi())) AS density,
       k.ks / (g.n * g.h * sqrt(2 * pi())) * g.n * (g.hi - g.lo) / 40.0 AS expected_orders
FROM g JOIN k ON g.point = k.point ORDER BY g.point"""

MONTHLY_REVENUE_AOV_SQL = f"""SELECT month, coalesce(sum(amount), 0.0) AS revenue, count(amount) AS orders_cnt,
  CASE WHEN count(amount) > 0 THEN coalesce(sum(amount), 0.0) / count(amount) END AS aov
FROM ({_DATED_AMOUNTS_SQL}) WHERE month IS NOT NULL AND month <= DATE '2025-07-01'
GROUP BY month ORDER BY month"""

MONTHLY_REVENUE_SQL = f"""SELECT month, coalesce(sum(amount), 0.0) AS revenue
FROM ({_DATED_AMOUNTS_SQL}) WHERE month IS NOT NULL GROUP BY month ORDER BY month"""

TOP_PRODUCTS_BY_NAME_SQL = """WITH t AS (
  SELECT p.product_name, CAST(sum(i.quantity) AS BIGINT) AS total_quantity
  FROM order_items i JOIN products p ON i.product_id = p.product_id GROUP BY p.product_name)
SELECT CAST(row_number() OVER (ORDER BY total_quantity DESC NULLS FIRST, product_name ASC NULLS LAST) AS INTEGER) AS rank,
       product_name, total_quantity
FROM t ORDER BY rank LIMIT 10"""

TOP_SELLERS_BY_NAME_SQL = """WITH t AS (
  SELECT s.seller_name, CAST(sum(i.quantity) AS BIGINT) AS total_quantity
  FROM order_items i JOIN products p ON i.product_id = p.product_id JOIN sellers s ON s.seller_id = p.seller_id
  GROUP BY s.seller_name)
SELECT CAST(row_number() OVER (ORDER BY total_quantity DESC NULLS FIRST, seller_name ASC NULLS LAST) AS INTEGER) AS rank,
       seller_name, total_quantity
FROM t ORDER BY rank LIMIT 10"""

TOP_PRODUCTS_BY_ID_SQL = """WITH t AS (
  SELECT product_id, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity
  FROM order_items WHERE product_id IS NOT NULL GROUP BY product_id
  ORDER BY total_quantity DESC, product_id LIMIT 10)
SELECT t.product_id, p.product_name, t.total_quantity FROM t JOIN products p ON p.product_id = t.product_id"""

TOP_SELLERS_BY_ID_SQL = f"""WITH l AS (SELECT p.seller_id, i.quantity FROM order_items i JOIN products p ON i.product_id = p.product_id),
t AS (SELECT seller_id, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity FROM l
      WHERE seller_id IS NOT NULL GROUP BY seller_id ORDER BY total_quantity DESC, seller_id LIMIT 10)
SELECT s.seller_id, s.seller_name, coalesce(s.location, 'unknown') AS location, s.rating, s.city,
       {sql_time('s.join_date')} AS join_date, t.total_quantity
FROM t JOIN sellers s ON s.seller_id = t.seller_id"""

ORDERS_PER_USER_HISTOGRAM_SQL = histogram_sql(
    "SELECT count(*) AS v FROM shop_orders WHERE user_id IS NOT NULL GROUP BY user_id", 30, "users"
)

PRODUCT_STATS_SQL = """SELECT 'stock_quantity' AS column_name, count(v) AS count, avg(v) AS mean,
       quantile_cont(v, 0.5) AS median, min(v) AS min, max(v) AS max
FROM (SELECT CAST(coalesce(stock_quantity, 0) AS DOUBLE) AS v FROM products)
UNION ALL
SELECT 'price', count(v), avg(v), quantile_cont(v, 0.5), min(v), max(v)
FROM (SELECT price AS v FROM products WHERE price IS NOT NULL)"""

ORDER_VALUE_STATS_SQL = f"""SELECT round(avg(v), 2) AS mean, round(quantile_cont(v, 0.5), 2) AS median,
       round(quantile_cont(v, 0.99), 2) AS p99 FROM ({_AMOUNTS_SQL})"""
