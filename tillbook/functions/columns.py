"""Column expressions shared by the views, cleaning rules and checks.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

# Accepted text layouts of a raw date or time: 'YYYY-MM-DD', optionally
# followed by a blank or 'T' and 'HH:MM:SS'. Anything else parses to NULL.
TIMESTAMP_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?\z"

# Money in the analytics layer: two decimals, eighteen digits.
MONEY = "decimal(18,2)"


def parse_timestamp_text(col: Column | str) -> Column:
    """Parse raw date/time text into ``timestamp_ntz``.

    Surrounding blanks are ignored and a bare date means midnight. Impossible
    calendar values (2025-02-30, month 13, hour 25), other layouts, words,
    empty text and NULL all give NULL; the layout test keeps the cast from
    accepting the looser forms Spark's own parser would take.
    """
    text = F.trim(F.col(col) if isinstance(col, str) else col)
    return F.when(text.rlike(TIMESTAMP_TEXT_PATTERN), text.try_cast("timestamp_ntz"))


def as_timestamp(df: DataFrame, name: str) -> Column:
    """``df[name]`` as ``timestamp_ntz``: parsed when it is text, cast otherwise."""
    field = df.schema[name]
    if isinstance(field.dataType, StringType):
        return parse_timestamp_text(F.col(name))
    return F.col(name).try_cast("timestamp_ntz")


def missing(col: Column | str, data_type=None) -> Column:
    """True where a value is NULL, or NaN in a floating column."""
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(data_type, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def finite_or_null(col: Column | str) -> Column:
    """A floating value with NaN turned into NULL."""
    c = (F.col(col) if isinstance(col, str) else col).cast("double")
    return F.when(~F.isnan(c), c)


def money(col: Column | str) -> Column:
    """An amount as ``decimal(18,2)``, rounded half away from zero.

    NULL, NaN and values that do not fit give NULL rather than failing the job.
    """
    return finite_or_null(col).try_cast(MONEY)


def month_start(col: Column | str) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(c.cast("date"), "month")


def weekday_sunday_zero(col: Column | str) -> Column:
    """Day of week with Sunday = 0 through Saturday = 6."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.dayofweek(c) - 1).cast("int")
