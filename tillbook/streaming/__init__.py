"""Structured Streaming jobs over arriving Parquet files: event cleaning and
continuously maintained order aggregates, with checkpointed progress."""
