"""Clicks joined with their visits, and abandoned carts, while visits and clicks arrive."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from tillbook.session import remove_folder
from tillbook.streaming.orders import batch_writer

EVENT_COLUMNS = ["event_id", "session_id", "event_type", "event_timestamp", "product_id"]
VISIT_COLUMNS = ["user_id", "device_type", "traffic_source"]
CART_EVENTS = {"added_at": "add_to_cart", "removed_at": "remove_from_cart", "purchased_at": "purchase"}


def _run(stream: DataFrame, write, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.outputMode("append").option("checkpointLocation", checkpoint_dir).foreachBatch(write)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


# ---- clicks with their visits ------------------------------------------------------


def start_events_with_visits(sessions_stream: DataFrame, events_stream: DataFrame, sink_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Append each click with its visit to ``joined`` under ``sink_dir`` once both are there; keep the others in ``waiting``.

    Either may come first, and however late the other is, they still meet: the visits that have arrived are kept
    in ``visits``, and each batch joins its clicks and the waiting ones with them. Repeated rows count once. What
    has arrived lies in these tables alone, so no task holds it in memory; a small batch reads the stored ids
    without shuffling them.

    A batch writes folders named after itself: new visits, what it joined, and all clicks that wait after it. A
    batch that runs again after a stop overwrites its own folders and reads those of the batches before, so
    nothing is lost or repeated.
    """
    clicks = events_stream.select(F.lit(True).alias("is_click"), *EVENT_COLUMNS)
    visits = sessions_stream.select(F.lit(False).alias("is_click"), "session_id", *VISIT_COLUMNS)
    written: list[int] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        clicks = batch.where("is_click").select(EVENT_COLUMNS).dropDuplicates(["event_id"])
        visits = batch.where("NOT is_click").select("session_id", *VISIT_COLUMNS).dropDuplicates(["session_id"])
        if batch_id:
            waiting = spark.read.schema(clicks.schema).parquet(_waiting(sink_dir, batch_id - 1))
            before = _stored(spark, f"{sink_dir}/joined", clicks.schema).where(F.col("batch_id") < batch_id)
            clicks = _unseen(clicks, "event_id", before.select("event_id").unionByName(waiting.select("event_id"))).unionByName(waiting)
            visits = _unseen(visits, "session_id", _stored(spark, f"{sink_dir}/visits", visits.schema).where(F.col("batch_id") < batch_id))
        visits.write.mode("overwrite").parquet(f"{sink_dir}/visits/batch_id={batch_id}")
        arrived = _stored(spark, f"{sink_dir}/visits", visits.schema).where(F.col("batch_id") <= batch_id).drop("batch_id")
        if batch_id:
            arrived = arrived.join(clicks.select("session_id"), "session_id", "left_semi")
        met = clicks.join(arrived.withColumn("met", F.lit(True)), "session_id", "left").persist()
        met.where("met").select(*EVENT_COLUMNS, *VISIT_COLUMNS).write.mode("overwrite").parquet(f"{sink_dir}/joined/batch_id={batch_id}")
        met.where("met IS NULL").select(EVENT_COLUMNS).write.mode("overwrite").parquet(_waiting(sink_dir, batch_id))
        met.unpersist()
        # A batch that is repeated needs the one before; readers may still be at that one too.
        written.append(batch_id)
        if len(written) > 3:
            remove_folder(spark, _waiting(sink_dir, written.pop(0)))

    return _run(clicks.unionByName(visits, allowMissingColumns=True), write, checkpoint_dir, available_now)


def _stored(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """The rows that batches have stored in ``folder``, with the ``batch_id`` of each."""
    return spark.read.schema(StructType([*schema, StructField("batch_id", LongType())])).parquet(folder)


def _unseen(rows: DataFrame, key: str, stored: DataFrame) -> DataFrame:
    """The rows whose key is not in ``stored``, NULL included. Only keys that are in both meet the rows again."""
    keys, known = rows.select(F.col(key).alias("new")), stored.select(F.col(key).alias("known"))
    repeated = known.join(keys, F.col("known").eqNullSafe(F.col("new")), "left_semi")
    return rows.join(repeated, F.col(key).eqNullSafe(F.col("known")), "left_anti")


def _waiting(sink_dir: str, batch_id: int) -> str:
    return f"{sink_dir}/waiting/{batch_id}"


def events_with_visits(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The clicks joined so far."""
    return spark.read.parquet(f"{sink_dir}/joined").select(*EVENT_COLUMNS, *VISIT_COLUMNS)


def events_without_visit(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The clicks whose visit had not arrived by the last finished batch."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{sink_dir}/waiting/*/_SUCCESS")
    done = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return spark.read.parquet(_waiting(sink_dir, max(int(f.getPath().getParent().getName()) for f in done)))


# ---- abandoned carts ---------------------------------------------------------------


def cart_changes(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Visits and clicks in one table, with the columns that decide about carts."""
    at = F.col("event_timestamp")
    clicks = events.select(
        "session_id", "product_id", at.alias("active_at"), *(F.when(F.col("event_type") == kind, at).alias(name) for name, kind in CART_EVENTS.items())
    )
    return clicks.unionByName(sessions.select("session_id", "user_id"), allowMissingColumns=True)


def latest_changes(changes: DataFrame) -> DataFrame:
    """One row per visit and product with the latest time of each kind of change.

    Such rows can be put together again in any order and number, repeated ones included, with the same result.
    """
    return changes.groupBy("session_id", "product_id").agg(*(F.max(c).alias(c) for c in ("active_at", *CART_EVENTS, "user_id")))


def start_carts(sessions_stream: DataFrame, events_stream: DataFrame, sink_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Store what arriving visits and clicks change about shopping carts; ``abandoned_carts`` lists them at any time.

    Each batch stores its latest changes in a partition of its own, which a repeated batch overwrites. No
    state is kept between batches, so late rows need no time limit and a restart loses and repeats nothing.
    """
    store = batch_writer(sink_dir)
    return _run(cart_changes(sessions_stream, events_stream), lambda batch, batch_id: store(latest_changes(batch), batch_id), checkpoint_dir, available_now)


def abandoned_carts(changes: DataFrame, now: datetime | None = None, wait: timedelta = timedelta(minutes=30)) -> DataFrame:
    """(session_id, user_id, product_ids, last_added_at) for visits without a purchase that left products in the cart.

    ``changes`` is the table that ``start_carts`` fills. With ``now``, only visits without an event in the
    ``wait`` before it are listed; without it, all visits are over. A product is left if it was added later than
    it was last removed. Ids NULL and -1 are no products. Guests have no ``user_id``.
    """
    left = F.col("product_id").isNotNull() & (F.col("product_id") != -1) & F.col("added_at").isNotNull()
    left &= F.col("removed_at").isNull() | (F.col("added_at") > F.col("removed_at"))
    carts = latest_changes(changes).groupBy("session_id").agg(
        F.max("user_id").alias("user_id"),
        F.array_sort(F.collect_list(F.when(left, F.col("product_id")))).alias("product_ids"),
        F.max(F.when(left, F.col("added_at"))).alias("last_added_at"),
        F.max("purchased_at").alias("purchased_at"),
        F.max("active_at").alias("active_at"),
    )
    carts = carts.where(F.col("purchased_at").isNull() & F.col("last_added_at").isNotNull())
    if now is not None:
        carts = carts.where(F.col("active_at") <= F.lit((now - wait).isoformat(" ")).cast("timestamp_ntz"))
    return carts.select("session_id", "user_id", "product_ids", "last_added_at")


# What both jobs return once everything has arrived, as DuckDB statements over the raw tables.
VISITS_WITH_EVENTS_SQL = """SELECT DISTINCT e.event_id, e.session_id, e.event_type, e.event_timestamp, e.product_id, s.user_id, s.device_type, s.traffic_source
FROM web_events e JOIN web_sessions s ON s.session_id = e.session_id"""

ABANDONED_CARTS_SQL = """WITH p AS (
  SELECT session_id, product_id, max(event_timestamp) FILTER (WHERE event_type = 'add_to_cart') AS added,
         max(event_timestamp) FILTER (WHERE event_type = 'remove_from_cart') AS removed
  FROM web_events WHERE product_id <> -1 GROUP BY 1, 2)
SELECT session_id, (SELECT max(user_id) FROM web_sessions s WHERE s.session_id = p.session_id) AS user_id,
       list(product_id ORDER BY product_id) AS product_ids, max(added) AS last_added_at
FROM p WHERE added IS NOT NULL AND (removed IS NULL OR added > removed)
  AND session_id NOT IN (SELECT session_id FROM web_events WHERE event_type = 'purchase' AND session_id IS NOT NULL)
GROUP BY session_id"""
