"""What customers paid, divided among the products in their orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.columns import MONEY
from tillbook.functions.ranking import global_row_number
from tillbook.operators.model import FACT_ORDERS_SQL, V_PRODUCTS_SQL, fact_items, fact_orders

#: Lines of one order up to which a single task ranks them; larger orders are ranked over the cluster.
BLOCK = 10_000
CENTS = "decimal(18,0)"


def _shares(amounts: DataFrame, lines: DataFrame) -> DataFrame:
    """Every line's part of every amount of its order, rounded towards zero, and the remainder of that division."""
    totals = lines.groupBy("order_id").agg(F.sum("part").alias("total"), F.count(F.lit(1)).alias("lines"))
    exact = F.abs("amount") * F.col("part")
    return (
        amounts.join(totals, "order_id")
        .join(lines, "order_id")
        .withColumn("cents", F.expr("abs(amount) * part div total"))
        .withColumn("lost", exact % F.col("total"))
    )


def allocated_product_revenue(orders: DataFrame, items: DataFrame, products: DataFrame, block: int = BLOCK) -> DataFrame:
    """(product_id, seller_id, orders, revenue): each order's amount divided by the list value of its lines.

    Every order row is divided, repeats included; repeated rows of a line are one line. Shares are whole
    cents: each line gets its exact share rounded towards zero, and the cents still missing go one each to the
    lines that lost most, then to the smaller line id. Negative amounts keep their sign. Amounts of orders
    without a line of positive value go to the row without a product, so revenue adds up to all amounts.

    Order rows with the same id and amount are divided once and counted.
    """
    amounts = (
        fact_orders(orders)
        .groupBy("order_id", (F.col("total_amount") * 100).cast(CENTS).alias("amount"))
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    # The line id rides along in place of the order id, which fact_items passes through untouched.
    keyed = items.dropDuplicates(["order_item_id"]).withColumn("order_id", F.struct("order_id", "order_item_id"))
    lines = fact_items(keyed, products).where("est_revenue > 0 AND order_id.order_id IS NOT NULL")
    lines = lines.select("order_id.*", "product_id", (F.col("est_revenue") * 100).cast(CENTS).alias("part"))

    shares = _shares(amounts, lines)
    order = [F.desc("lost"), F.asc("order_item_id")]
    one_order = Window.partitionBy("order_id", "amount")
    small = (
        shares.where(F.col("lines") <= block)
        .withColumn("missing", F.sum("lost").over(one_order) / F.col("total"))
        .withColumn("place", F.row_number().over(one_order.orderBy(*order)).cast("long"))
    )
    ranked = global_row_number(shares.where(F.col("lines") > block), [F.col("order_id"), F.col("amount"), *order], "row")
    first = ranked.groupBy("order_id", "amount").agg(F.min("row").alias("first"), (F.sum("lost") / F.max("total")).alias("missing"))
    large = ranked.join(first, ["order_id", "amount"]).withColumn("place", F.col("row") - F.col("first") + 1)

    columns = ["order_id", "product_id", "amount", "copies", "cents", "missing", "place"]
    cents = F.col("cents") + (F.col("place") <= F.col("missing")).cast("long")
    given = small.select(columns).unionByName(large.select(columns)).select(
        "order_id", "product_id", (F.signum("amount").cast("decimal(1,0)") * cents.cast(CENTS) * F.col("copies")).alias("cents")
    )
    rest = amounts.join(lines.select("order_id").distinct(), "order_id", "left_anti").select(
        "order_id", F.lit(None).cast("bigint").alias("product_id"), (F.col("amount") * F.col("copies")).alias("cents")
    )
    per_product = given.unionByName(rest).groupBy("product_id").agg(
        F.count_distinct("order_id").alias("orders"), (F.sum("cents") / 100).cast(MONEY).alias("revenue")
    )
    sellers = products.select(F.col("product_id").cast("bigint").alias("product_id"), F.col("seller_id").cast("bigint").alias("seller_id"))
    return per_product.join(sellers, "product_id", "left").select("product_id", "seller_id", "orders", "revenue")


# The same division as a DuckDB statement over the raw tables.
ALLOCATED_PRODUCT_REVENUE_SQL = f"""WITH o AS (
  SELECT row_number() OVER () AS n, order_id, CAST(total_amount * 100 AS HUGEINT) AS amount FROM ({FACT_ORDERS_SQL})),
l AS (
  SELECT DISTINCT i.order_item_id, i.order_id, i.product_id, CAST(i.quantity * p.price * 100 AS HUGEINT) AS part
  FROM order_items i JOIN ({V_PRODUCTS_SQL}) p USING (product_id) WHERE i.quantity * p.price > 0),
s AS (
  SELECT o.n, o.order_id, o.amount, l.product_id, l.order_item_id, abs(o.amount) * l.part AS exact, sum(l.part) OVER (PARTITION BY o.n)::HUGEINT AS total
  FROM o JOIN l ON l.order_id = o.order_id),
r AS (
  SELECT *, abs(amount) - sum(exact // total) OVER (PARTITION BY n) AS missing,
         row_number() OVER (PARTITION BY n ORDER BY exact % total DESC, order_item_id) AS place FROM s),
given AS (
  SELECT order_id, product_id, sign(amount) * (exact // total + CASE WHEN place <= missing THEN 1 ELSE 0 END) AS cents FROM r
  UNION ALL SELECT order_id, NULL, amount FROM o WHERE n NOT IN (SELECT n FROM s))
SELECT g.product_id, p.seller_id, count(DISTINCT g.order_id) AS orders, CAST(sum(g.cents) / 100 AS DECIMAL(18,2)) AS revenue
FROM given g LEFT JOIN products p ON p.product_id = g.product_id GROUP BY 1, 2"""
