"""Typed views over the clean tables and the two fact tables.

Revenue only ever comes from ``fact_orders.total_amount`` and units only from
``fact_items.quantity``; the marts aggregate the two separately so that no
join can multiply revenue. Quantity x list price is always called an
estimate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import MONEY, as_timestamp, money
from tillbook.functions.sql_text import sql_money, sql_time


def v_orders(orders: DataFrame) -> DataFrame:
    """Orders with a parsed order time and the amount as money.

    One row per input row (repeats kept). Unparsable order times are NULL; a
    NULL or NaN amount stays NULL. ``status`` and ``seller_id`` are not
    carried.
    """
    return orders.select(
        F.col("order_id"),
        F.col("user_id").cast("bigint").alias("user_id"),
        as_timestamp(orders, "order_date").alias("order_date"),
        money("total_amount").alias("total_amount"),
    )


def v_order_items(items: DataFrame) -> DataFrame:
    """Order lines: order, product and integer quantity, all rows kept."""
    return items.select(
        F.col("order_id"),
        F.col("product_id").cast("bigint").alias("product_id"),
        F.col("quantity").try_cast("int").alias("quantity"),
    )


def v_products(products: DataFrame) -> DataFrame:
    """Products with the list price as money; names and categories as stored."""
    return products.select(
        F.col("product_id").cast("bigint").alias("product_id"),
        F.col("product_name"),
        F.col("category"),
        money("price").alias("price"),
        F.col("seller_id").cast("bigint").alias("seller_id"),
    )


def v_sellers(sellers: DataFrame) -> DataFrame:
    """Sellers: id, name as stored and location, 'unknown' where missing."""
    location = (
        F.coalesce(F.col("location").cast("string"), F.lit("unknown"))
        if "location" in sellers.columns
        else F.lit("unknown")
    )
    return sellers.select(
        F.col("seller_id").cast("bigint").alias("seller_id"),
        F.col("seller_name"),
        location.alias("location"),
    )


def fact_orders(orders: DataFrame) -> DataFrame:
    """Every order row with its parsed time; a missing amount counts as 0.

    Cancelled and returned orders count like any other, as in the reports
    this feeds; callers that want only completed orders filter the input.
    """
    v = v_orders(orders)
    return v.withColumn(
        "total_amount", F.coalesce(F.col("total_amount"), F.lit(0).cast(MONEY))
    )


def fact_items(items: DataFrame, products: DataFrame) -> DataFrame:
    """Lines of known products with quantity, list price and ``est_revenue``.

    Lines with a NULL or unknown product id drop out; lines whose order is
    missing stay. NULL quantity and price count as 0. The products table is a
    reference table sized by catalogue, not by order volume, so Spark
    broadcasts it when its estimated size is under the broadcast threshold;
    a broadcast join streams the lines where they are, so the hot
    best-selling product costs nothing extra. Beyond the threshold both sides
    shuffle on product id and adaptive execution splits the hot product's
    partition.
    """
    lines = v_order_items(items)
    prices = v_products(products).select("product_id", "price")
    joined = lines.join(prices, "product_id", "inner")
    quantity = F.coalesce(F.col("quantity"), F.lit(0)).cast("int")
    price = F.coalesce(F.col("price"), F.lit(0).cast(MONEY)).cast(MONEY)
    return joined.select(
        "order_id",
        "product_id",
        quantity.alias("quantity"),
        price.alias("price"),
        (quantity.cast("decimal(10,0)") * price).try_cast(MONEY).alias("est_revenue"),
    )


# DuckDB statements over the raw tables that state what each view returns.

V_ORDERS_SQL = (
    f"SELECT order_id, user_id, {sql_time('order_date')} AS order_date, "
    f"{sql_money('total_amount')} AS total_amount FROM shop_orders"
)
V_ORDER_ITEMS_SQL = "SELECT order_id, product_id, try_cast(quantity AS INTEGER) AS quantity FROM order_items"
V_PRODUCTS_SQL = (
    f"SELECT product_id, product_name, category, {sql_money('price')} AS price, seller_id FROM products"
)
V_SELLERS_SQL = "SELECT seller_id, seller_name, coalesce(location, 'unknown') AS location FROM sellers"
FACT_ORDERS_SQL = (
    "SELECT order_id, user_id, order_date, coalesce(total_amount, CAST(0 AS DECIMAL(18,2))) AS total_amount "
    f"FROM ({V_ORDERS_SQL})"
)
FACT_ITEMS_SQL = f"""SELECT i.order_id, i.product_id, coalesce(i.quantity, 0) AS quantity,
  coalesce(p.price, CAST(0 AS DECIMAL(18,2))) AS price,
  CAST(coalesce(i.quantity, 0) * coalesce(p.price, 0) AS DECIMAL(18,2)) AS est_revenue
FROM ({V_ORDER_ITEMS_SQL}) i JOIN ({V_PRODUCTS_SQL}) p ON i.product_id = p.product_id"""

# Common prefix that defines the facts and views as CTEs.
FACTS_CTE = (
    f"WITH fact_orders AS ({FACT_ORDERS_SQL}), fact_items AS ({FACT_ITEMS_SQL}), "
    f"v_products AS ({V_PRODUCTS_SQL}), v_sellers AS ({V_SELLERS_SQL})"
)
