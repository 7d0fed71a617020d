"""Report measures and the datasets behind the dashboard pages.

Measures take an optional ``where`` filter (a Column over the order facts
and calendar attributes) and ``by`` grouping, so one function serves every
slicer combination; drill-throughs return the detail rows of one entity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.binning import equal_width_histogram
from tillbook.functions.columns import MONEY, month_start
from tillbook.functions.sql_text import histogram_sql, sql_cents, sql_decimal_ratio, sql_month
from tillbook.operators.marts import (
    calendar_attributes,
    DIM_DATE_SQL,
    ORDER_ANOMALIES_BODY_SQL,
    ORDER_FACTS_SQL,
    PRODUCT_UNITS_SQL,
    SELLER_UNITS_SQL,
    order_facts,
)
from tillbook.operators.model import FACT_ORDERS_SQL, FACTS_CTE
from tillbook.operators.rfm import RFM_SEGMENTS_SQL

# Page titles of the product details page.
PRODUCT_TITLE_PREFIX = "Product details: "
PRODUCT_PROMPT = "Select a product on the Products page"


def _with_calendar(order_facts: DataFrame) -> DataFrame:
    """Order facts with the calendar attributes of their order date (NULL for NULL dates).

    The attributes are functions of the date, computed in place: the same
    values a join with the calendar would give, without a join or a broadcast.
    """
    return order_facts.select("*", *calendar_attributes(F.col("order_date").cast("date")))


def revenue_measure(order_facts: DataFrame, by=(), where: Column | None = None) -> DataFrame:
    """Sum of ``total_amount`` per group of calendar attributes, under a filter.

    ``by`` names calendar attributes (``yyyymm``, ``year``, ``quarter``,
    ``dow_name_short`` ...) or order fact columns; ``where`` may use either.
    Rows with a NULL order date have NULL attributes: they count in
    unfiltered totals and fail any calendar filter.
    """
    rows = _with_calendar(order_facts)
    if where is not None:
        rows = rows.where(where)
    by = list(by)
    agg = F.sum("total_amount").cast(MONEY).alias("revenue")
    if not by:
        return rows.agg(agg)
    return rows.groupBy(*by).agg(agg).orderBy(*[F.col(c).asc_nulls_last() for c in by])


def revenue_prev_month(order_facts: DataFrame, where: Column | None = None, by=()) -> DataFrame:
    """Each calendar month's revenue next to the previous calendar month's and the change.

    Months run from the first to the last order date, months without orders
    included. The previous month is found by shifting the month key by one
    calendar month, so a month without orders is never bridged to an older one.
    ``by`` names columns to group by; every group then has a row for every month.
    ``where`` (a filter on ``month`` or a group) applies after the shift, so the
    first selected month still shows the revenue of the month before it.
    """
    by = list(by)
    monthly = order_facts.groupBy(*by, F.trunc("order_date", "month").alias("month")).agg(
        F.sum("total_amount").cast(MONEY).alias("revenue")
    )
    revenue = monthly.where(F.col("month").isNotNull())
    # The first and last order months bound the calendar's months; derived
    # from the (small) monthly table, so the orders are scanned once.
    months = revenue.agg(F.min("month").alias("lo"), F.max("month").alias("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    if by:
        months = monthly.select(*by).distinct().crossJoin(F.broadcast(months))
    shifted = revenue.select(*by, F.add_months("month", 1).alias("month"), F.col("revenue").alias("revenue_prev_month"))
    # Each group and month has at most one row of each kind; NULL groups match like any other.
    rows = (
        months.withColumn("listed", F.lit(True))
        .unionByName(revenue, allowMissingColumns=True)
        .unionByName(shifted, allowMissingColumns=True)
        .groupBy(*by, "month")
        .agg(*[F.max(c).alias(c) for c in ("listed", "revenue", "revenue_prev_month")])
        .where("listed")
        .select(
            *by,
            "month",
            "revenue",
            "revenue_prev_month",
            (F.col("revenue") - F.col("revenue_prev_month")).cast(MONEY).alias("mom_change"),
        )
    )
    if where is not None:
        rows = rows.where(where)
    return rows.orderBy(*by, "month")


def segment_revenue_trend(fact_orders: DataFrame, rfm_segments: DataFrame) -> DataFrame:
    """Monthly revenue per customer segment, the month before and the change.

    Orders are summed per customer and month before they meet the segments;
    orders without a user belong to the segment of the NULL user.
    """
    monthly = fact_orders.groupBy("user_id", month_start("order_date").alias("order_date")).agg(F.sum("total_amount").alias("total_amount"))
    segments = rfm_segments.select(F.col("user_id").alias("member"), "rfm_segment")
    return revenue_prev_month(monthly.join(segments, F.col("user_id").eqNullSafe(F.col("member"))), by=["rfm_segment"])


def selected_product(v_products: DataFrame, where: Column | None = None) -> DataFrame:
    """The product name when the filter leaves exactly one distinct name, with a page title."""
    rows = v_products if where is None else v_products.where(where)
    names = rows.where(F.col("product_name").isNotNull()).agg(
        F.count_distinct("product_name").alias("k"), F.max("product_name").alias("name")
    )
    selected = F.when(F.col("k") == 1, F.col("name"))
    return names.select(
        selected.alias("selected_name"),
        F.coalesce(F.concat(F.lit(PRODUCT_TITLE_PREFIX), selected), F.lit(PRODUCT_PROMPT)).alias("title"),
    )


def overview_kpis(fact_orders: DataFrame, fact_items: DataFrame, where: Column | None = None) -> DataFrame:
    """Revenue, orders, distinct customers, units and average order value over the selection."""
    rows = fact_orders if where is None else fact_orders.where(where)
    units = (
        fact_items.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.sum("quantity").alias("units"))
    )
    joined = rows.join(units, "order_id", "left")
    agg = joined.agg(
        F.sum("total_amount").cast(MONEY).alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("user_id").alias("customers"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units_sold"),
    )
    aov = F.round(
        F.try_divide(F.col("revenue").cast("decimal(38,2)"), F.col("orders").cast("decimal(20,0)")), 6
    ).cast("decimal(38,6)")
    return agg.withColumn("aov", F.when(F.col("orders") > 0, aov))


def order_date_range(start=None, end=None) -> Column | None:
    """A filter on ``order_date`` between two dates (inclusive); None when open on both ends."""
    cond = None
    d = F.col("order_date").cast("date")
    if start is not None:
        cond = d >= F.lit(str(start)[:10]).cast("date")
    if end is not None:
        c = d <= F.lit(str(end)[:10]).cast("date")
        cond = c if cond is None else cond & c
    return cond


def segment_activity(rfm_segments: DataFrame) -> DataFrame:
    """Customers, orders, spend and mean recency per RFM segment."""
    return (
        rfm_segments.groupBy("rfm_segment")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.sum("frequency").cast("bigint").alias("orders"),
            F.sum("monetary").cast(MONEY).alias("spend"),
            F.avg(F.col("recency").cast("double")).alias("mean_recency"),
        )
        .orderBy("rfm_segment")
    )


def top_n(mart: DataFrame, metric: str, n: int, key: str, where: Column | None = None, columns=None) -> DataFrame:
    """The ``n`` mart rows with the largest ``metric`` (ties by ``key``), ranked 1..n."""
    rows = mart if where is None else mart.where(where)
    order = [F.col(metric).desc_nulls_last(), F.col(key).asc_nulls_last()]
    top = rows.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    cols = columns or [c for c in mart.columns]
    return ranked.select("rank", *cols).orderBy("rank")


def seller_performance_distribution(seller_units: DataFrame, bins: int = 10) -> DataFrame:
    """Sellers binned by units sold."""
    return equal_width_histogram(seller_units, "units_sold", bins, "sellers")


def category_share(product_units: DataFrame) -> DataFrame:
    """Units sold per category and the category's share of all units."""
    per_category = product_units.groupBy("category").agg(
        F.sum("units_sold").cast("bigint").alias("units_sold")
    )
    total = F.sum("units_sold").over(Window.partitionBy())
    return per_category.select(
        "category",
        "units_sold",
        F.when(total != 0, F.col("units_sold") / total).alias("share"),
    ).orderBy(F.col("units_sold").desc(), "category")


def discrepancy_histogram(order_anomalies: DataFrame, bins: int = 20) -> DataFrame:
    """Flagged orders binned by their gap between paid total and line estimate."""
    return equal_width_histogram(order_anomalies, "diff", bins, "orders")


def customer_drillthrough(order_facts: DataFrame, user_id, where: Column | None = None) -> DataFrame:
    """Each order row of one customer with date, amount and units."""
    rows = order_facts.where(F.col("user_id") == F.lit(user_id))
    if where is not None:
        rows = rows.where(where)
    return rows.select("order_id", "order_date", "total_amount", "items_count").orderBy(
        F.col("order_date").asc_nulls_last(), "order_id"
    )


def orders_of_customer(fact_orders: DataFrame, fact_items: DataFrame, user_id) -> DataFrame:
    """The order facts of one customer; only the lines of that customer's orders are summed."""
    own = fact_orders.where(F.col("user_id") == F.lit(user_id))
    return order_facts(own, fact_items.join(own.select("order_id"), "order_id", "left_semi"))


def product_lines(fact_items: DataFrame, order_facts: DataFrame) -> DataFrame:
    """Lines paired with every order row of their order id (a line with none appears once)."""
    orders = order_facts.where(F.col("order_id").isNotNull()).select("order_id", "order_date", "user_id")
    return fact_items.join(orders, "order_id", "left")


def product_drillthrough(fact_items: DataFrame, order_facts: DataFrame, product_id) -> DataFrame:
    """Order lines of one product with the order's date and buyer."""
    lines = fact_items.where(F.col("product_id") == F.lit(product_id))
    return product_lines(lines, order_facts).select(
        "order_id", "order_date", "user_id", "quantity", "price", "est_revenue"
    )


def seller_drillthrough(fact_items: DataFrame, order_facts: DataFrame, products: DataFrame, seller_id) -> DataFrame:
    """Order lines of every product the seller offers (the product's seller, not the order's)."""
    offered = products.where(F.col("seller_id") == F.lit(seller_id)).select("product_id", "product_name")
    lines = fact_items.join(offered, "product_id", "inner")
    return product_lines(lines, order_facts).select(
        "product_id", "product_name", "order_id", "order_date", "user_id", "quantity", "price", "est_revenue"
    )


# DuckDB statements over the raw tables that state each report dataset, with
# the parameters the dashboard jobs use (product 1, customer 1, seller 1, top 10).
REVENUE_MEASURE_SQL = f"""WITH of AS ({ORDER_FACTS_SQL}), cal AS ({DIM_DATE_SQL})
SELECT cal.yyyymm, CAST(sum(of.total_amount) AS DECIMAL(18,2)) AS revenue
FROM of LEFT JOIN cal ON cal.dt = of.order_date GROUP BY cal.yyyymm ORDER BY 1 NULLS LAST"""

REVENUE_PREV_MONTH_SQL = f"""WITH of AS ({ORDER_FACTS_SQL}), cal AS ({DIM_DATE_SQL}),
months AS (SELECT DISTINCT month_start AS month FROM cal),
rev AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, CAST(sum(total_amount) AS DECIMAL(18,2)) AS revenue
        FROM of WHERE order_date IS NOT NULL GROUP BY 1)
SELECT m.month, r.revenue, p.revenue AS revenue_prev_month, CAST(r.revenue - p.revenue AS DECIMAL(18,2)) AS mom_change
FROM months m LEFT JOIN rev r ON r.month = m.month
LEFT JOIN rev p ON p.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)
ORDER BY 1"""

SEGMENT_REVENUE_TREND_SQL = f"""WITH s AS ({RFM_SEGMENTS_SQL}),
o AS (SELECT user_id, {sql_month('order_date')} AS month, total_amount FROM ({FACT_ORDERS_SQL})),
rev AS (SELECT s.rfm_segment, o.month, CAST(sum(o.total_amount) AS DECIMAL(18,2)) AS revenue
        FROM o JOIN s ON s.user_id IS NOT DISTINCT FROM o.user_id WHERE o.month IS NOT NULL GROUP BY 1, 2),
months AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM o),
g AS (SELECT DISTINCT rfm_segment, months.month FROM s CROSS JOIN months)
SELECT g.rfm_segment, g.month, r.revenue, p.revenue AS revenue_prev_month, CAST(r.revenue - p.revenue AS DECIMAL(18,2)) AS mom_change
FROM g LEFT JOIN rev r ON r.rfm_segment = g.rfm_segment AND r.month = g.month
LEFT JOIN rev p ON p.rfm_segment = g.rfm_segment AND p.month = CAST(g.month - INTERVAL 1 MONTH AS DATE)
ORDER BY 1, 2"""

SELECTED_PRODUCT_SQL = f"""WITH n AS (SELECT count(DISTINCT product_name) AS k, max(product_name) AS name
                  FROM products WHERE product_id = 1 AND product_name IS NOT NULL)
SELECT CASE WHEN k = 1 THEN name END AS selected_name,
       coalesce('{PRODUCT_TITLE_PREFIX}' || CASE WHEN k = 1 THEN name END, '{PRODUCT_PROMPT}') AS title FROM n"""

OVERVIEW_KPIS_SQL = f"""{FACTS_CTE},
units AS (SELECT order_id, sum(quantity) AS units FROM fact_items WHERE order_id IS NOT NULL GROUP BY order_id),
g AS (SELECT CAST(sum(o.total_amount) AS DECIMAL(18,2)) AS revenue, count(*) AS orders,
             count(DISTINCT o.user_id) AS customers, CAST(coalesce(sum(u.units), 0) AS BIGINT) AS units_sold
      FROM fact_orders o LEFT JOIN units u ON o.order_id = u.order_id)
SELECT revenue, orders, customers, units_sold,
       CASE WHEN orders > 0 THEN {sql_decimal_ratio(sql_cents('revenue'), 'orders', 6, 'DECIMAL(38,6)')} END AS aov
FROM g"""

SEGMENT_ACTIVITY_SQL = f"""WITH s AS ({RFM_SEGMENTS_SQL})
SELECT rfm_segment, count(*) AS customers, CAST(sum(frequency) AS BIGINT) AS orders,
       CAST(sum(monetary) AS DECIMAL(18,2)) AS spend, avg(CAST(recency AS DOUBLE)) AS mean_recency
FROM s GROUP BY rfm_segment ORDER BY rfm_segment"""

TOP_N_RANKING_SQL = f"""WITH pu AS ({PRODUCT_UNITS_SQL})
SELECT CAST(row_number() OVER (ORDER BY units_sold DESC NULLS LAST, product_id) AS INTEGER) AS rank,
       product_id, product_name, category, units_sold
FROM pu ORDER BY rank LIMIT 10"""

SELLER_PERFORMANCE_DISTRIBUTION_SQL = histogram_sql(
    f"WITH su AS ({SELLER_UNITS_SQL}) SELECT units_sold AS v FROM su", 10, "sellers"
)

CATEGORY_SHARE_SQL = f"""WITH pu AS ({PRODUCT_UNITS_SQL}),
c AS (SELECT category, CAST(sum(units_sold) AS BIGINT) AS units_sold FROM pu GROUP BY category)
SELECT category, units_sold,
       CASE WHEN sum(units_sold) OVER () <> 0 THEN units_sold / sum(units_sold) OVER () END AS share
FROM c"""

DISCREPANCY_HISTOGRAM_SQL = histogram_sql(
    f"{ORDER_ANOMALIES_BODY_SQL} SELECT diff AS v FROM anomalies", 20, "orders"
)

CUSTOMER_DRILLTHROUGH_SQL = f"""WITH of AS ({ORDER_FACTS_SQL})
SELECT order_id, order_date, total_amount, items_count FROM of WHERE user_id = 1"""

_LINES_WITH_ORDERS = f"""{FACTS_CTE},
of AS (SELECT o.order_id, CAST(o.order_date AS DATE) AS order_date, o.user_id FROM fact_orders o WHERE o.order_id IS NOT NULL),
lines AS (SELECT i.*, of.order_date, of.user_id FROM fact_items i LEFT JOIN of ON of.order_id = i.order_id)"""

PRODUCT_DRILLTHROUGH_SQL = f"""{_LINES_WITH_ORDERS}
SELECT order_id, order_date, user_id, quantity, price, est_revenue FROM lines WHERE product_id = 1"""

SELLER_DRILLTHROUGH_SQL = f"""{_LINES_WITH_ORDERS}
SELECT l.product_id, p.product_name, l.order_id, l.order_date, l.user_id, l.quantity, l.price, l.est_revenue
FROM lines l JOIN products p ON p.product_id = l.product_id WHERE p.seller_id = 1"""
