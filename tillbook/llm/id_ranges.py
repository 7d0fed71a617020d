"""Rows dealt out by ranges of their id, so that ordered work needs no global sort."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.session import shuffle_partitions


def with_range(rows: DataFrame, id_col: str, parts: int | None = None) -> DataFrame:
    """``rows`` with a column ``part``: 0, 1, 2, ... by ascending id, each with about as many rows.

    The limits are fixed numbers in the plan, so a task that runs again puts every row where it was.
    Equal ids share a part. ``parts`` is the session's shuffle width unless given. An empty table and one
    that needs no limits have part 0 alone.
    """
    parts = parts or shuffle_partitions(rows.sparkSession)
    ids = rows.select(F.col(id_col).cast("double").alias("id"))
    limits = ids.approxQuantile("id", [i / parts for i in range(1, parts)], 0.2 / parts) if parts > 1 else []
    if not limits:
        return rows.withColumn("part", F.lit(0))
    splits = [float("-inf"), *sorted(set(limits)), float("inf")]
    placed = Bucketizer(splits=splits, inputCol="_id_as_double", outputCol="part").transform(rows.withColumn("_id_as_double", F.col(id_col).cast("double")))
    return placed.withColumn("part", F.col("part").cast("int")).drop("_id_as_double")
