"""Products that are bought together more often than chance explains."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Products of one order up to which a task pairs them all; larger orders are dealt into blocks that meet pairwise.
BLOCK = 500


def order_baskets(items: DataFrame, products: DataFrame) -> DataFrame:
    """(order_id, product_id): the distinct known products on the lines of each order."""
    known = products.select(F.col("product_id").cast("bigint").alias("product_id")).distinct()
    lines = items.select("order_id", F.col("product_id").cast("bigint").alias("product_id")).where("order_id IS NOT NULL")
    return lines.distinct().join(known, "product_id", "left_semi").select("order_id", "product_id")


def _pairs(rows: DataFrame, keys: list[str]) -> DataFrame:
    """(a, b) with a < b for products that share ``keys``, once for each order."""
    other = rows.withColumnRenamed("product_id", "b").withColumnRenamed("side", "other_side")
    return rows.withColumnRenamed("product_id", "a").join(other, keys).where("a < b")


def shared_orders(baskets: DataFrame, block: int = BLOCK) -> DataFrame:
    """(a, b, shared_orders) for all products a < b that share a basket.

    Pairs are counted where they arise, so a best-seller costs no more than its partners. The products of an
    order above ``block`` are dealt into blocks, and every two blocks meet in a task of their own.
    """
    large = baskets.groupBy("order_id").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > block)
    small = _pairs(baskets.join(large, "order_id", "left_anti").withColumn("side", F.lit(0)), ["order_id"])
    blocks = F.ceil(F.col("size") / block).cast("int")
    dealt = baskets.join(large, "order_id").withColumn("blocks", blocks).withColumn("own", F.pmod(F.xxhash64("product_id"), "blocks").cast("int"))
    # A product visits the pair of its block with each block; within its own block both sides are the same.
    meets = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    meets = meets.selectExpr("order_id", "product_id", "least(own, other) AS low", "greatest(own, other) AS high", "own AS side")
    crossed = _pairs(meets, ["order_id", "low", "high"]).where("low = high OR side <> other_side")
    both = small.select("a", "b").unionByName(crossed.select("a", "b"))
    return both.groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared_orders"))


def products_bought_together(items: DataFrame, products: DataFrame, n: int = 5, min_shared: int = 5, block: int = BLOCK) -> DataFrame:
    """The ``n`` best partners of each product: (product_id, rank, other_product_id, other_product_name, shared_orders, lift).

    ``lift`` is how many times more often two products share an order than if they were bought independently.
    Partners need ``min_shared`` common orders and a lift above 1; they rank by lift, then by common orders, then
    by id. Quantities and repeated lines don't matter, and orders need no row among the orders. Products in
    fewer orders than ``min_shared`` cannot have partners and are left out before pairs are formed.
    """
    baskets = order_baskets(items, products)
    frequent = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders")).where(F.col("orders") >= min_shared)
    pairs = shared_orders(baskets.join(frequent.select("product_id"), "product_id", "left_semi"), block).where(F.col("shared_orders") >= min_shared)
    total = baskets.agg(F.count_distinct("order_id").alias("baskets"))
    sized = pairs.join(frequent.toDF("a", "orders_a"), "a").join(frequent.toDF("b", "orders_b"), "b").crossJoin(F.broadcast(total))
    together, apart = (F.col(x).cast("decimal(19,0)") * F.col(y).cast("decimal(19,0)") for x, y in (("shared_orders", "baskets"), ("orders_a", "orders_b")))
    linked = sized.where(together > apart).withColumn("lift", together.cast("double") / apart.cast("double"))
    sides = F.explode(F.array(F.struct(F.col("a").alias("product_id"), F.col("b").alias("other")), F.struct(F.col("b").alias("product_id"), F.col("a").alias("other"))))
    each = linked.select(sides.alias("p"), "shared_orders", "lift").select("p.*", "shared_orders", "lift")
    order = Window.partitionBy("product_id").orderBy(F.desc("lift"), F.desc("shared_orders"), "other")
    best = each.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    names = products.select(F.col("product_id").cast("bigint").alias("other"), F.col("product_name").alias("other_product_name"))
    return best.join(names, "other").select("product_id", "rank", F.col("other").alias("other_product_id"), "other_product_name", "shared_orders", "lift")


# The five best partners of each product, as a DuckDB statement over the raw tables.
PRODUCTS_BOUGHT_TOGETHER_SQL = """WITH basket AS (
  SELECT DISTINCT i.order_id, i.product_id FROM order_items i JOIN products USING (product_id) WHERE i.order_id IS NOT NULL),
size AS (SELECT product_id, count(*) AS orders FROM basket GROUP BY product_id),
pair AS (
  SELECT a.product_id, b.product_id AS other, count(*) AS shared_orders
  FROM basket a JOIN basket b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY ALL HAVING count(*) >= 5),
lifted AS (
  SELECT p.*, CAST(shared_orders * (SELECT count(DISTINCT order_id) FROM basket) AS DOUBLE) / (x.orders * y.orders) AS lift
  FROM pair p JOIN size x ON x.product_id = p.product_id JOIN size y ON y.product_id = p.other),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY product_id ORDER BY lift DESC, shared_orders DESC, other) AS INTEGER) AS rank
  FROM lifted WHERE lift > 1)
SELECT r.product_id, r.rank, r.other, n.product_name, r.shared_orders, r.lift
FROM ranked r JOIN products n ON n.product_id = r.other WHERE r.rank <= 5"""
