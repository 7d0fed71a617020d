"""Cleaning tracked events as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillbook.operators.cleaning import fill_event_keys


def start_events_clean(
    events_stream: DataFrame, sink_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Append cleaned events (NULL product and seller ids as -1) to a Parquet table.

    The file sink records each committed micro-batch in its own log and the
    checkpoint records the source offsets, so a restart resumes where it
    stopped: no input row is lost or written twice, and repeated or late
    rows pass through like any other row.
    """
    writer = (
        fill_event_keys(events_stream)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(sink_dir)
