"""Connected components of a link table that never leaves the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (two long columns); the component is its smallest node.

    Every round hooks each node's larger neighbours, then its smaller ones, to the smallest node
    it knows, until every component is a star. A hot node's neighbours are reduced to their
    minimum before the shuffle and are never gathered in one task. Nulls and loops are ignored.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = (F.col(f"`{name}`") for name in links.columns[:2])
    links = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(a.isNotNull() & b.isNotNull() & (a != b))
    links, before = links.distinct().checkpoint(), None
    while True:
        state = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if state == before or state[0] == 0:
            break
        before = state
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m"))
        larger = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.expr("least(u, m)").alias("v"))
        lowest = larger.groupBy("u").agg(F.min("v").alias("m"))
        hooked = larger.join(lowest, "u").select(F.expr("inline(array(named_struct('a', u, 'b', m), named_struct('a', v, 'b', m)))").alias("u", "v"))
        links = hooked.where("u > v").distinct().checkpoint()
    roots = links.select(F.col("v").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
