"""Continuously maintained order aggregates: monthly revenue and missing-value counts.

Both are streaming aggregations whose state (one row per month, or one row
in total) lives in the checkpointed state store. Late rows for past months
simply update those months: no watermark is set, because the state is
bounded by the calendar rather than by the data volume. Each micro-batch's
full result is written to a snapshot partition named after the batch id;
rewriting the same batch after a restart overwrites the same partition, so
the stored table never double-counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.columns import finite_or_null, month_start, parse_timestamp_text


def monthly_revenue_updates(orders_stream: DataFrame) -> DataFrame:
    """Streaming revenue per month of parsed order time (undated rows dropped)."""
    month = month_start(parse_timestamp_text(F.col("order_date").cast("string")))
    return (
        orders_stream.select(month.alias("month"), finite_or_null("total_amount").alias("amount"))
        .where(F.col("month").isNotNull())
        .groupBy("month")
        .agg(F.coalesce(F.sum("amount"), F.lit(0.0)).alias("revenue"))
    )


def critical_null_updates(orders_stream: DataFrame) -> DataFrame:
    """Streaming counts of missing order times and missing amounts."""
    amount = F.col("total_amount").cast("double")
    return orders_stream.agg(
        F.count_if(parse_timestamp_text(F.col("order_date").cast("string")).isNull()).alias("date_nulls"),
        F.count_if(amount.isNull() | F.isnan(amount)).alias("amount_nulls"),
    )


def batch_writer(sink_dir: str):
    """A sink that stores each batch in a partition of its own, which the same batch overwrites if it is repeated."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(sink_dir)
        )

    return write


def start_snapshots(
    aggregate: DataFrame, sink_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Run a streaming aggregate in complete mode, storing each batch's result as a snapshot."""
    writer = (
        aggregate.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(batch_writer(sink_dir))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def latest_snapshot(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The most recent complete result written by ``start_snapshots``."""
    snaps = spark.read.parquet(sink_dir)
    # One number; as a literal it lets the scan open that snapshot's folder only.
    latest = snaps.agg(F.max("batch_id")).first()[0]
    return snaps.where(F.col("batch_id") == F.lit(latest)).drop("batch_id")


def monthly_revenue_table(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The stored monthly revenue (month, revenue) as of the last committed batch."""
    return latest_snapshot(spark, sink_dir).select("month", "revenue").orderBy("month")


def critical_nulls_table(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The stored missing-value counts as check rows, each present only when above 0."""
    snap = latest_snapshot(spark, sink_dir)
    rows = snap.select(
        F.explode(
            F.array(
                F.struct(F.lit("orders.order_date nulls").alias("check"), F.col("date_nulls").alias("cnt")),
                F.struct(F.lit("orders.total_amount nulls").alias("check"), F.col("amount_nulls").alias("cnt")),
            )
        ).alias("e")
    ).select("e.check", F.col("e.cnt").cast("bigint").alias("cnt"))
    return rows.where(F.col("cnt") > 0)
