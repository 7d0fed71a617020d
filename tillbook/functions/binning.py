"""Equal-width histograms, shared by every distribution report.

Two passes over the values: one global aggregate finds the bounds (a single
row, broadcast to every task), then each value is mapped to its bin and the
bins are counted with map-side partial aggregation. Empty bins come from a
``range`` of bin numbers, so no bin is ever missing and nothing is collected
on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def histogram_bounds(values: DataFrame, bins: int) -> DataFrame:
    """One row ``lo, hi, w`` for the non-missing ``v`` values, or no row if none.

    A constant range is widened by 0.5 on each side so it still has width.
    """
    stats = values.agg(
        F.min("v").alias("lo0"), F.max("v").alias("hi0"), F.count("*").alias("n")
    ).where(F.col("n") > 0)
    same = F.col("lo0") == F.col("hi0")
    lo = F.when(same, F.col("lo0") - 0.5).otherwise(F.col("lo0"))
    hi = F.when(same, F.col("hi0") + 0.5).otherwise(F.col("hi0"))
    return stats.select(lo.alias("lo"), hi.alias("hi")).withColumn(
        "w", (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    )


def equal_width_histogram(
    df: DataFrame, value: Column | str, bins: int, count_name: str
) -> DataFrame:
    """Count values into ``bins`` equal-width bins between their min and max.

    Output columns: ``bin`` (0-based int), ``lower``, ``upper`` and
    ``count_name``. Bin b covers [lo + b*w, lo + (b+1)*w); the last bin also
    takes the maximum. NULL and NaN values are left out; no values gives no
    rows. The counts add up to the number of values.
    """
    if bins < 1:
        raise ValueError("bins must be at least 1")
    v = F.col(value) if isinstance(value, str) else value
    values = df.select(v.cast("double").alias("v")).where(
        F.col("v").isNotNull() & ~F.isnan("v")
    )
    bounds = histogram_bounds(values, bins)
    spark = df.sparkSession
    binned = values.crossJoin(F.broadcast(bounds)).select(
        F.least(
            F.floor((F.col("v") - F.col("lo")) / F.col("w")).cast("int"), F.lit(bins - 1)
        ).alias("bin")
    )
    counts = binned.groupBy("bin").agg(F.count("*").alias(count_name))
    grid = (
        spark.range(bins)
        .select(F.col("id").cast("int").alias("bin"))
        .crossJoin(F.broadcast(bounds))
        .select(
            "bin",
            (F.col("lo") + F.col("bin") * F.col("w")).alias("lower"),
            (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("upper"),
        )
    )
    return (
        grid.join(counts, "bin", "left")
        .select(
            "bin",
            "lower",
            "upper",
            F.coalesce(F.col(count_name), F.lit(0)).cast("bigint").alias(count_name),
        )
        .orderBy("bin")
    )
