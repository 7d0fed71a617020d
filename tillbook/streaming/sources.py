"""Streaming readers over folders of arriving Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_files(data_dir: str, name: str) -> str:
    """A path pattern that only the table ``name`` matches, stored as one file or as a folder of files.

    A stream lists whatever its path matches; the pattern makes it accept a single file too.
    """
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame over the Parquet files arriving in ``folder``.

    ``file_glob`` restricts the stream to matching file names (for a folder
    that holds several tables); ``max_files_per_trigger`` bounds each
    micro-batch so a backlog is worked off in several steps.
    """
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)
