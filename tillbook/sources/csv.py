"""CSV export and import of whole tables.

An export is a folder of part files written in parallel, one per
partition, each with its own header line. A byte-order mark, when asked
for, is written by prefixing U+FEFF to the first header name, so every part
file starts with it; Spark's CSV reader drops it again on read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType, TimestampType

BYTE_ORDER_MARK = "﻿"

# Layout of timestamps in exported text; microseconds follow only when non-zero.
TIMESTAMP_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"
TIMESTAMP_READ_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"

# Read-side marker for a field with nothing in it. A NULL is written as an
# empty field and an empty string as "", and Spark's reader would turn both
# into NULL; naming the empty field explicitly keeps "" as an empty string.
_UNQUOTED_EMPTY = "\u0000"


def timestamp_text(col: Column, zoned: bool = True) -> Column:
    """'YYYY-MM-DD HH:MM:SS', with '.ffffff' appended only when the time has microseconds.

    ``zoned`` is False for times without a time zone, which no session zone may shift.
    """
    if not zoned:
        text = col.cast("string")
        return F.when(F.length(text) > 19, F.rpad(text, 26, "0")).otherwise(text)
    whole = F.date_format(col, TIMESTAMP_TEXT_FORMAT)
    return F.when(
        F.date_format(col, "SSSSSS") == "000000", whole
    ).otherwise(F.date_format(col, TIMESTAMP_TEXT_FORMAT + ".SSSSSS"))


def write_csv(df: DataFrame, path: str, bom: bool = False, mode: str = "errorifexists") -> None:
    """Write ``df`` as a CSV folder with a header; NULL becomes an empty field.

    Values keep their surrounding blanks, quotes inside values are doubled,
    and timestamps are written as 'YYYY-MM-DD HH:MM:SS' (plus '.ffffff' when
    the time has microseconds). An existing folder is an error unless
    ``mode`` says otherwise.
    """
    out = df.select(
        *[
            timestamp_text(F.col(f"`{f.name}`"), isinstance(f.dataType, TimestampType)).alias(f.name)
            if isinstance(f.dataType, (TimestampType, TimestampNTZType))
            else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )
    if bom and df.columns:
        first = df.columns[0]
        out = out.withColumnRenamed(first, BYTE_ORDER_MARK + first)
    (
        out.write.mode(mode)
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def csv_scan(
    spark: SparkSession, path: str, schema: StructType | str | None = None, multi_line: bool = True
) -> DataFrame:
    """Read a CSV file or folder with a header, with a given schema or inferred types.

    A leading byte-order mark is removed from the first column name, quoted
    fields may hold separators, quotes and line breaks, empty fields read as
    NULL and a quoted empty string ("") reads as an empty string. Pass
    ``multi_line=False`` when no value holds a line break: Spark then splits
    large files between tasks.
    """
    reader = (
        spark.read.option("header", True)
        .option("encoding", "UTF-8")
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("nullValue", _UNQUOTED_EMPTY)
        .option("emptyValue", "")
        .option("timestampFormat", TIMESTAMP_READ_FORMAT)
        .option("timestampNTZFormat", TIMESTAMP_READ_FORMAT)
    )
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    df = reader.csv(path)
    renamed = [c[1:] if c.startswith(BYTE_ORDER_MARK) else c for c in df.columns]
    return df.toDF(*renamed) if renamed != df.columns else df
