"""Streams over arriving files: late rows, several batches and restarts."""

from pyspark.sql import functions as F

from tillbook.operators import cleaning, quality, stats
from tillbook.streaming import events, orders
from tillbook.streaming.sources import parquet_stream


def _land(df, folder, parts):
    """Write ``df`` split into ``parts`` arrival files (in order) under ``folder``."""
    with_part = df.withColumn("_p", F.monotonically_increasing_id() % parts)
    for p in range(parts):
        with_part.where(F.col("_p") == p).drop("_p").coalesce(1).write.mode("append").parquet(folder)


def test_events_stream_restart_loses_and_repeats_nothing(spark, scratch, data_root):
    raw = spark.read.parquet(f"{data_root}/odd/web_events.parquet")
    landing = f"{scratch}/landing"
    first, second = raw.randomSplit([0.5, 0.5], seed=3)
    _land(first, landing, 3)
    stream = parquet_stream(spark, landing, raw.schema, max_files_per_trigger=1)
    events.start_events_clean(stream, f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    _land(second, landing, 2)
    stream = parquet_stream(spark, landing, raw.schema, max_files_per_trigger=1)
    events.start_events_clean(stream, f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    got = spark.read.parquet(f"{scratch}/out")
    want = cleaning.fill_event_keys(raw)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_monthly_revenue_stream_takes_late_rows(spark, scratch, data_root):
    raw = spark.read.parquet(f"{data_root}/odd/shop_orders.parquet")
    landing = f"{scratch}/landing"
    early, late = raw.randomSplit([0.7, 0.3], seed=5)
    _land(early, landing, 2)
    agg = orders.monthly_revenue_updates(parquet_stream(spark, landing, raw.schema, max_files_per_trigger=1))
    orders.start_snapshots(agg, f"{scratch}/rev", f"{scratch}/ck").awaitTermination()
    _land(late, landing, 2)
    agg = orders.monthly_revenue_updates(parquet_stream(spark, landing, raw.schema, max_files_per_trigger=1))
    orders.start_snapshots(agg, f"{scratch}/rev", f"{scratch}/ck").awaitTermination()
    got = {r["month"]: r["revenue"] for r in orders.monthly_revenue_table(spark, f"{scratch}/rev").collect()}
    want = {r["month"]: r["revenue"] for r in stats.monthly_revenue(raw).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[m] - want[m]) <= 1e-6 * max(1.0, abs(want[m])) for m in want)

    nulls = orders.critical_null_updates(parquet_stream(spark, landing, raw.schema, max_files_per_trigger=2))
    orders.start_snapshots(nulls, f"{scratch}/nulls", f"{scratch}/ck2").awaitTermination()
    got_nulls = sorted(orders.critical_nulls_table(spark, f"{scratch}/nulls").collect())
    assert got_nulls == sorted(quality.check_critical_nulls(raw).collect())
