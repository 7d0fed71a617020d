"""Exact percentiles without funnelling the values through one task.

Spark's exact ``percentile`` keeps a map of every distinct value and merges
all of them in a single task. Here the distinct values and their counts are
range-partitioned and checkpointed to the shared folder; each partition's
total count gives it a global offset (a table with one row per partition),
and a running count inside each partition gives every distinct value the
global rank range it occupies. The few target ranks (two per percentage)
are broadcast and matched against those ranges. Interpolation follows
Spark's ``percentile``: position (n - 1) * p, linear between its neighbours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.session import ensure_checkpoint_dir


def ranked_distinct_values(values: DataFrame, value: str = "v", num_partitions: int | None = None) -> DataFrame:
    """Distinct values with their count ``w`` and ``start``, the number of smaller values."""
    spark = values.sparkSession
    ensure_checkpoint_dir(spark)
    counts = values.groupBy(value).agg(F.count(F.lit(1)).alias("w"))
    by_range = (
        counts.repartitionByRange(num_partitions, F.col(value).asc())
        if num_partitions
        else counts.repartitionByRange(F.col(value).asc())
    )
    ranged = (
        by_range
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    sizes = ranged.groupBy("_part").agg(F.sum("w").alias("_size"))
    # One row per partition: the unpartitioned window is bounded by the partition count.
    offsets = sizes.select("_part", (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_offset"))
    before = F.coalesce(
        F.sum("w").over(
            Window.partitionBy("_part").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.lit(0),
    )
    return (
        ranged.withColumn("_before", before)
        .join(F.broadcast(offsets), "_part")
        .select(value, "w", (F.col("_offset") + F.col("_before")).alias("start"))
    )


def exact_percentiles(values: DataFrame, value: str, percentages: dict[str, float]) -> DataFrame:
    """One row with one column per name in ``percentages`` (NULL when there are no values).

    ``values`` holds the (non-null) values in column ``value``.
    """
    spark = values.sparkSession
    v = values.select(F.col(value).cast("double").alias("v")).where(F.col("v").isNotNull())
    located = ranked_distinct_values(v, "v")
    n = located.agg(F.sum("w").alias("n"))
    names = list(percentages)
    targets = spark.createDataFrame(
        [(i, float(percentages[name])) for i, name in enumerate(names)], "i int, p double"
    ).crossJoin(n)
    pos = (F.col("n") - 1) * F.col("p")
    targets = targets.select("i", pos.alias("pos"), F.floor(pos).alias("lo"), F.ceil(pos).alias("hi"))
    ranks = targets.select("i", "pos", "lo", "hi", F.explode(F.array("lo", "hi")).alias("k")).distinct()
    # At most two target ranks per percentage: a proven-small broadcast.
    picked = F.broadcast(ranks).join(
        located, (F.col("k") >= F.col("start")) & (F.col("k") < F.col("start") + F.col("w")), "inner"
    )
    per_target = picked.groupBy("i", "pos", "lo", "hi").agg(
        F.max(F.when(F.col("k") == F.col("lo"), F.col("v"))).alias("lv"),
        F.max(F.when(F.col("k") == F.col("hi"), F.col("v"))).alias("hv"),
    )
    result: Column = F.when(F.col("hi") == F.col("lo"), F.col("lv")).otherwise(
        (F.col("hi") - F.col("pos")) * F.col("lv") + (F.col("pos") - F.col("lo")) * F.col("hv")
    )
    return per_target.agg(
        *[F.max(F.when(F.col("i") == i, result)).alias(name) for i, name in enumerate(names)]
    )
