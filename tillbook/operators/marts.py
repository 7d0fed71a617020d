"""The stored marts: monthly topline, per-order facts, product and seller
units, customer summary, cohorts, estimated product revenue, the calendar
and order anomalies.

Lines are always reduced to one value per ``order_id`` (or joined on it)
before they meet the order rows, and order revenue is summed from order rows
only, so a join never multiplies revenue. Every aggregate is algebraic
(sum, count, min, max) and so runs with map-side partial aggregation; a hot
key such as the best-selling product is combined inside each task before the
shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.columns import MONEY, month_start, weekday_sunday_zero
from tillbook.functions.sql_text import sql_cents, sql_decimal_ratio, sql_month
from tillbook.operators.model import FACTS_CTE, v_products, v_sellers


def line_sums(fact_items: DataFrame) -> DataFrame:
    """Quantity and estimated revenue per (order_id, product_id), a NULL order id included.

    Every mart built from these sums equals the one built from the lines themselves. Stored once, they
    spare each mart of a build from reading and joining the lines again.
    """
    return fact_items.groupBy("order_id", "product_id").agg(F.sum("quantity").alias("quantity"), F.sum("est_revenue").alias("est_revenue"))


def _units_per_order(fact_items: DataFrame) -> DataFrame:
    """Units per order id over the known-product lines (NULL ids never join)."""
    return (
        fact_items.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.sum("quantity").alias("units"))
    )


def order_units(fact_orders: DataFrame, fact_items: DataFrame) -> DataFrame:
    """Every order row with the ``units`` on the lines of its order, NULL if it has none."""
    return fact_orders.join(_units_per_order(fact_items), "order_id", "left")


def _as_of_date(as_of) -> Column:
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, Column):
        return as_of.cast("date")
    if isinstance(as_of, (_dt.date, _dt.datetime)):
        return F.lit(as_of.isoformat()[:10]).cast("date")
    return F.lit(str(as_of)).cast("date")


def _aov(revenue: Column, orders: Column) -> Column:
    """revenue / orders, rounded half away from zero to 6 decimals."""
    ratio = F.try_divide(revenue.cast("decimal(38,2)"), orders.cast("decimal(20,0)"))
    return F.round(ratio, 6).cast("decimal(38,6)")


def topline_monthly(fact_orders: DataFrame, fact_items: DataFrame, approx_customers: bool = False) -> DataFrame:
    """Monthly revenue, orders, customers, units sold and average order value.

    One row per month of order time (order rows with no time form one NULL
    month). Units are the quantities of the lines paired with the month's
    order rows by ``order_id``, 0 if none. With ``approx_customers`` the
    distinct customer count is a HyperLogLog++ estimate (about 1% relative
    standard error), which avoids the exact distinct shuffle on very large
    order volumes.
    """
    return topline_of(order_units(fact_orders, fact_items), approx_customers)


def topline_of(order_units: DataFrame, approx_customers: bool = False) -> DataFrame:
    """The monthly topline from order rows with their units."""
    rows = order_units.withColumn("month", month_start("order_date"))
    customers = (
        F.approx_count_distinct("user_id", 0.01) if approx_customers else F.count_distinct("user_id")
    )
    agg = rows.groupBy("month").agg(
        F.sum("total_amount").cast(MONEY).alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
        customers.cast("bigint").alias("customers"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units_sold"),
    )
    return agg.withColumn("aov", _aov(F.col("revenue"), F.col("orders"))).orderBy(
        F.col("month").asc_nulls_last()
    )


def order_facts(fact_orders: DataFrame, fact_items: DataFrame) -> DataFrame:
    """One row per order row: date, amount, units in the order, weekday and hour."""
    return order_facts_of(order_units(fact_orders, fact_items))


def order_facts_of(order_units: DataFrame) -> DataFrame:
    """The order facts from order rows with their units."""
    return order_units.select(
        "order_id",
        "user_id",
        F.col("order_date").cast("date").alias("order_date"),
        "total_amount",
        F.coalesce(F.col("units"), F.lit(0)).cast("int").alias("items_count"),
        weekday_sunday_zero("order_date").alias("dow"),
        F.hour("order_date").cast("int").alias("hour"),
    )


def _order_rows(fact_orders: DataFrame) -> DataFrame:
    """One row per order id: how many order rows carry it, their first/last date and their customer.

    A line pairs with every order row of its order id, so each paired
    quantity counts ``n_rows`` times. Reducing the order side to one row per
    id first means a repeated (even hot) order id never multiplies rows in a
    join; the multiplication happens arithmetically afterwards. Order rows of
    several customers under one id are ``shared`` and name none of them.
    """
    shared = F.coalesce(F.min("user_id") != F.max("user_id"), F.lit(False))
    return (
        fact_orders.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min(F.col("order_date").cast("date")).alias("first_date"),
            F.max(F.col("order_date").cast("date")).alias("last_date"),
            F.when(~shared, F.min("user_id")).alias("user_id"),
            shared.alias("shared"),
        )
    )


def sales(fact_orders: DataFrame, fact_items: DataFrame) -> DataFrame:
    """Each line that has an order, with its units over all rows of that order, their dates and their customer.

    Product and seller units both come from these rows, so a build that stores them joins lines and orders once.
    """
    lines = fact_items.where(F.col("order_id").isNotNull()).select("order_id", "product_id", "quantity")
    return lines.join(_order_rows(fact_orders), "order_id", "inner").select(
        "order_id",
        "product_id",
        (F.col("quantity") * F.col("n_rows")).alias("units"),
        "first_date",
        "last_date",
        "user_id",
        "shared",
    )


def product_units(fact_orders: DataFrame, fact_items: DataFrame, products: DataFrame) -> DataFrame:
    """Units sold and first/last sale date per product that has sold.

    Each line pairs with each order row of its order id: lines without an
    order drop out and repeated order rows multiply their lines, which is
    what the reconciliation check against raw lines detects. Order rows are
    counted per order before the join, so no pair is ever materialised.
    """
    return product_units_of(sales(fact_orders, fact_items), products)


def product_units_of(sales: DataFrame, products: DataFrame) -> DataFrame:
    """The units per product from the sales."""
    per_product = sales.groupBy("product_id").agg(
        F.sum("units").cast("bigint").alias("units_sold"),
        F.min("first_date").alias("first_sale_date"),
        F.max("last_date").alias("last_sale_date"),
    )
    names = v_products(products).select("product_id", "product_name", "category", "seller_id")
    return per_product.join(names, "product_id", "inner").select(
        "product_id", "product_name", "category", "seller_id",
        "units_sold", "first_sale_date", "last_sale_date",
    )


def seller_units(
    fact_orders: DataFrame, fact_items: DataFrame, products: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Units, distinct orders and distinct customers per seller of the products sold.

    The seller is the product's seller, never the one named on the order.
    """
    return seller_units_of(sales(fact_orders, fact_items), fact_orders, products, sellers)


def seller_units_of(sales: DataFrame, fact_orders: DataFrame, products: DataFrame, sellers: DataFrame) -> DataFrame:
    """The units, orders and customers per seller from the sales.

    Sales are reduced to one row per seller and order, then to one per seller
    and customer. Only orders that several customers share are joined with
    their distinct customers, so the rows grow with distinct combinations.
    """
    product_seller = (
        v_products(products).where(F.col("seller_id").isNotNull()).select("product_id", "seller_id")
    )
    sold = sales.join(product_seller, "product_id", "inner")
    per_order = (
        sold.groupBy("seller_id", "order_id")
        .agg(F.sum("units").alias("units"), F.max("user_id").alias("user_id"))
        .select("seller_id", "user_id", "units", F.lit(1).alias("orders"))
    )
    order_users = (
        fact_orders.where(F.col("order_id").isNotNull() & F.col("user_id").isNotNull())
        .select("order_id", "user_id")
        .distinct()
    )
    sharing = (
        sold.where("shared")
        .select("seller_id", "order_id")
        .distinct()
        .join(order_users, "order_id", "inner")
        .select("seller_id", "user_id", F.lit(0).cast("bigint").alias("units"), F.lit(0).alias("orders"))
    )
    per_customer = (
        per_order.unionByName(sharing)
        .groupBy("seller_id", "user_id")
        .agg(F.sum("units").alias("units"), F.sum("orders").alias("orders"))
    )
    per_seller = per_customer.groupBy("seller_id").agg(
        F.sum("units").cast("bigint").alias("units_sold"),
        F.sum("orders").alias("orders"),
        F.count("user_id").alias("customers"),
    )
    return per_seller.join(v_sellers(sellers), "seller_id", "inner").select(
        "seller_id", "seller_name", "location", "units_sold", "orders", "customers"
    )


def customer_summary(fact_orders: DataFrame, as_of=None) -> DataFrame:
    """Orders, spend, average order value, first/last order date and recency per user.

    Rows without a user form one NULL-user group. ``as_of`` (default today)
    is the date recency is measured from; pin it for reproducible output.
    """
    agg = fact_orders.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders_count"),
        F.sum("total_amount").cast(MONEY).alias("total_spend"),
        F.min(F.col("order_date").cast("date")).alias("first_order_date"),
        F.max(F.col("order_date").cast("date")).alias("last_order_date"),
    )
    avg = F.round(
        F.try_divide(F.col("total_spend"), F.col("orders_count").cast("decimal(19,0)")), 2
    ).cast(MONEY)
    return agg.select(
        "user_id",
        "orders_count",
        "total_spend",
        avg.alias("avg_order_value"),
        "first_order_date",
        "last_order_date",
        F.datediff(_as_of_date(as_of), F.col("last_order_date")).cast("int").alias("recency_days"),
    )


def cohorts_monthly(fact_orders: DataFrame) -> DataFrame:
    """Distinct buyers per (month of first order, month of activity).

    Works on the distinct (user, month) pairs, at most one per user and
    month, so the per-user window that finds each cohort stays small even
    for a user with a huge number of orders.
    """
    pairs = (
        fact_orders.where(F.col("user_id").isNotNull())
        .select("user_id", month_start("order_date").alias("order_month"))
        .distinct()
    )
    with_cohort = pairs.withColumn(
        "cohort_month", F.min("order_month").over(Window.partitionBy("user_id"))
    )
    return (
        with_cohort.groupBy("cohort_month", "order_month")
        .agg(F.count(F.lit(1)).alias("users"))
        .orderBy(F.col("cohort_month").asc_nulls_last(), F.col("order_month").asc_nulls_last())
    )


def product_est_revenue(fact_items: DataFrame, products: DataFrame) -> DataFrame:
    """Estimated revenue (quantity x list price) per product, orders not required."""
    per_product = fact_items.groupBy("product_id").agg(
        F.sum("est_revenue").cast(MONEY).alias("est_revenue")
    )
    names = v_products(products).select("product_id", "product_name", "category")
    return per_product.join(names, "product_id", "inner").select(
        "product_id", "product_name", "category", "est_revenue"
    )


def calendar_attributes(day: Column | str) -> list[Column]:
    """The calendar's report attributes of a date, as named columns (without the date)."""
    dt = F.col(day) if isinstance(day, str) else day
    dow = weekday_sunday_zero(dt)
    quarter_start = F.trunc(dt, "quarter")
    return [
        F.year(dt).alias("year"),
        F.month(dt).alias("month"),
        F.dayofmonth(dt).alias("day"),
        F.date_format(dt, "yyyy-MM").alias("yyyymm"),
        F.concat(F.year(dt).cast("string"), F.lit("-Q"), F.quarter(dt).cast("string")).alias("year_quarter"),
        F.quarter(dt).alias("quarter"),
        dow.alias("dow_num"),
        F.date_format(dt, "EEE").alias("dow_name_short"),
        F.rpad(F.date_format(dt, "EEEE"), 9, " ").alias("dow_name_full"),
        dow.isin(0, 6).alias("is_weekend"),
        F.trunc(dt, "month").alias("month_start"),
        F.last_day(dt).alias("month_end"),
        quarter_start.alias("quarter_start"),
        F.last_day(F.add_months(quarter_start, 2)).alias("quarter_end"),
    ]


def dim_date(fact_orders: DataFrame) -> DataFrame:
    """A gap-free calendar from the first to the last order date, with report attributes."""
    bounds = fact_orders.agg(
        F.min(F.col("order_date").cast("date")).alias("lo"),
        F.max(F.col("order_date").cast("date")).alias("hi"),
    ).where(F.col("lo").isNotNull())
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("dt"))
    return days.select("dt", *calendar_attributes("dt"))


def order_anomalies(fact_orders: DataFrame, fact_items: DataFrame, threshold: float = 50) -> DataFrame:
    """Order rows whose paid total is at least ``threshold`` away from their line estimate.

    The estimate is the sum of ``est_revenue`` of the order's lines (0 if
    none). Largest absolute gap first.
    """
    est = (
        fact_items.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.sum("est_revenue").alias("est"))
    )
    rows = fact_orders.join(est, "order_id", "left").select(
        "order_id",
        "order_date",
        "total_amount",
        F.coalesce(F.col("est"), F.lit(0)).cast(MONEY).alias("items_est_sum"),
    )
    diff = (F.col("total_amount") - F.col("items_est_sum")).cast(MONEY)
    pct = F.when(
        F.col("total_amount") != 0,
        F.round(F.try_divide(F.col("diff") * 100, F.col("total_amount")), 2),
    ).cast("decimal(38,2)")
    return (
        rows.withColumn("diff", diff)
        .where(F.abs(F.col("diff")) >= F.lit(threshold))
        .withColumn("diff_pct", pct)
        .orderBy(F.abs(F.col("diff")).desc(), F.col("order_id").asc_nulls_last())
    )


# DuckDB statements over the raw tables that state what each mart returns.
_UNITS = "units AS (SELECT order_id, sum(quantity) AS units FROM fact_items WHERE order_id IS NOT NULL GROUP BY order_id)"

TOPLINE_MONTHLY_SQL = f"""{FACTS_CTE}, {_UNITS},
r AS (SELECT {sql_month('o.order_date')} AS month, o.user_id, o.total_amount, u.units
      FROM fact_orders o LEFT JOIN units u ON o.order_id = u.order_id),
g AS (SELECT month, CAST(sum(total_amount) AS DECIMAL(18,2)) AS revenue, count(*) AS orders,
             count(DISTINCT user_id) AS customers, CAST(coalesce(sum(units), 0) AS BIGINT) AS units_sold
      FROM r GROUP BY month)
SELECT month, revenue, orders, customers, units_sold,
       {sql_decimal_ratio(sql_cents('revenue'), 'orders', 6, 'DECIMAL(38,6)')} AS aov
FROM g ORDER BY month NULLS LAST"""

ORDER_FACTS_SQL = f"""{FACTS_CTE}, {_UNITS}
SELECT o.order_id, o.user_id, CAST(o.order_date AS DATE) AS order_date, o.total_amount,
       CAST(coalesce(u.units, 0) AS INTEGER) AS items_count,
       CAST(dayofweek(o.order_date) AS INTEGER) AS dow, CAST(hour(o.order_date) AS INTEGER) AS hour
FROM fact_orders o LEFT JOIN units u ON o.order_id = u.order_id"""

PRODUCT_UNITS_SQL = f"""{FACTS_CTE}
SELECT p.product_id, p.product_name, p.category, p.seller_id, CAST(sum(i.quantity) AS BIGINT) AS units_sold,
       min(CAST(o.order_date AS DATE)) AS first_sale_date, max(CAST(o.order_date AS DATE)) AS last_sale_date
FROM fact_items i JOIN fact_orders o ON i.order_id = o.order_id
JOIN v_products p ON p.product_id = i.product_id
GROUP BY p.product_id, p.product_name, p.category, p.seller_id"""

SELLER_UNITS_SQL = f"""{FACTS_CTE}
SELECT s.seller_id, s.seller_name, s.location, CAST(sum(i.quantity) AS BIGINT) AS units_sold,
       count(DISTINCT o.order_id) AS orders, count(DISTINCT o.user_id) AS customers
FROM fact_items i JOIN fact_orders o ON i.order_id = o.order_id
JOIN v_products p ON p.product_id = i.product_id
JOIN v_sellers s ON s.seller_id = p.seller_id
GROUP BY s.seller_id, s.seller_name, s.location"""

# Recency is measured from this date in every stated result.
SQL_AS_OF = "DATE '2025-08-08'"

CUSTOMER_SUMMARY_SQL = f"""{FACTS_CTE},
g AS (SELECT user_id, count(*) AS orders_count, CAST(sum(total_amount) AS DECIMAL(18,2)) AS total_spend,
             min(CAST(order_date AS DATE)) AS first_order_date, max(CAST(order_date AS DATE)) AS last_order_date
      FROM fact_orders GROUP BY user_id)
SELECT user_id, orders_count, total_spend,
       {sql_decimal_ratio(sql_cents('total_spend'), 'orders_count', 2, 'DECIMAL(18,2)')} AS avg_order_value,
       first_order_date, last_order_date,
       CAST(date_diff('day', last_order_date, {SQL_AS_OF}) AS INTEGER) AS recency_days
FROM g"""

COHORTS_MONTHLY_SQL = f"""{FACTS_CTE},
pairs AS (SELECT DISTINCT user_id, {sql_month('order_date')} AS order_month FROM fact_orders WHERE user_id IS NOT NULL),
c AS (SELECT user_id, min(order_month) AS cohort_month FROM pairs GROUP BY user_id)
SELECT c.cohort_month, p.order_month, count(*) AS users
FROM pairs p JOIN c ON p.user_id = c.user_id
GROUP BY c.cohort_month, p.order_month
ORDER BY 1 NULLS LAST, 2 NULLS LAST"""

PRODUCT_EST_REVENUE_SQL = f"""{FACTS_CTE}
SELECT p.product_id, p.product_name, p.category, CAST(sum(i.est_revenue) AS DECIMAL(18,2)) AS est_revenue
FROM fact_items i JOIN v_products p ON p.product_id = i.product_id
GROUP BY p.product_id, p.product_name, p.category"""

DIM_DATE_DAYS_SQL = f"""{FACTS_CTE},
b AS (SELECT min(CAST(order_date AS DATE)) AS lo, max(CAST(order_date AS DATE)) AS hi FROM fact_orders),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS dt FROM b WHERE lo IS NOT NULL)"""

DIM_DATE_SQL = f"""{DIM_DATE_DAYS_SQL}
SELECT dt, CAST(year(dt) AS INTEGER) AS year, CAST(month(dt) AS INTEGER) AS month, CAST(day(dt) AS INTEGER) AS day,
       strftime(dt, '%Y-%m') AS yyyymm, strftime(dt, '%Y') || '-Q' || CAST(quarter(dt) AS VARCHAR) AS year_quarter,
       CAST(quarter(dt) AS INTEGER) AS quarter, CAST(dayofweek(dt) AS INTEGER) AS dow_num,
       strftime(dt, '%a') AS dow_name_short, rpad(dayname(dt), 9, ' ') AS dow_name_full,
       dayofweek(dt) IN (0, 6) AS is_weekend,
       CAST(date_trunc('month', dt) AS DATE) AS month_start, CAST(last_day(dt) AS DATE) AS month_end,
       CAST(date_trunc('quarter', dt) AS DATE) AS quarter_start,
       CAST(last_day(CAST(date_trunc('quarter', dt) + INTERVAL 2 MONTH AS DATE)) AS DATE) AS quarter_end
FROM d"""

ORDER_ANOMALIES_BODY_SQL = f"""{FACTS_CTE},
est AS (SELECT order_id, sum(est_revenue) AS est FROM fact_items WHERE order_id IS NOT NULL GROUP BY order_id),
r AS (SELECT o.order_id, o.order_date, o.total_amount, CAST(coalesce(e.est, 0) AS DECIMAL(18,2)) AS items_est_sum
      FROM fact_orders o LEFT JOIN est e ON o.order_id = e.order_id),
d AS (SELECT *, CAST(total_amount - items_est_sum AS DECIMAL(18,2)) AS diff FROM r),
anomalies AS (
  SELECT order_id, order_date, total_amount, items_est_sum, diff,
         CASE WHEN total_amount <> 0 THEN
           {sql_decimal_ratio(sql_cents('diff') + ' * 10000', sql_cents('total_amount'), 2, 'DECIMAL(38,2)')} END AS diff_pct
  FROM d WHERE abs(diff) >= 50)"""

ORDER_ANOMALIES_SQL = f"""{ORDER_ANOMALIES_BODY_SQL}
SELECT * FROM anomalies ORDER BY abs(diff) DESC, order_id"""
