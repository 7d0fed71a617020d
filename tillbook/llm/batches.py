"""Bounded memory for tasks that read texts in Python."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import SparkSession

#: Spark's limit for the data that a Python worker gets at a time, and ours.
LIMIT, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 4 << 20


def bound_batches(spark: SparkSession) -> None:
    """Let Python workers get a few megabytes at a time from now on, unless the session has a limit of its own.

    Spark's default of 64 MB costs several times as much in every running task, in the JVM and in Python.
    Results don't depend on it. One longer text still comes whole.
    """
    if LIMIT not in spark.conf.getAll:
        spark.conf.set(LIMIT, BATCH_BYTES)


def return_memory() -> None:
    """Give memory that Arrow has freed back to the system, as workers live on through later stages."""
    pa.default_memory_pool().release_unused()
