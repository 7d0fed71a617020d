"""Profiling of raw and clean tables: counts, missing values, uniqueness,
delimiter leaks, key checks and value minimums.

Each profile is one aggregate per table (or per column, for distinct
counts), combined with ``unionByName`` into one small result; nothing but
the final summary reaches the driver. Whole tables are always profiled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    FloatType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from tillbook.functions.columns import missing
from tillbook.functions.sql_text import sql_time
from tillbook.tables import RAW_COLUMNS


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _is_floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (DoubleType, FloatType))


def _present(df: DataFrame, name: str) -> Column:
    """True where a value counts as present: not NULL and, for floats, not NaN."""
    c = F.col(f"`{name}`")
    if _is_floating(df, name):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def table_preview(df: DataFrame, n: int = 5, order_by: list[Column | str] | None = None) -> DataFrame:
    """The first ``n`` rows in the given order (any ``n`` rows without one)."""
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Exact row count per table, repeated rows included."""
    return _union(
        [
            df.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table_name"), "rows"
            )
            for name, df in tables.items()
        ]
    )


def _null_counts_row(df: DataFrame) -> DataFrame:
    """One row with a NULL (or NaN) count per column, named like the column."""
    return df.agg(
        *[
            F.count_if(missing(F.col(f"`{c}`"), df.schema[c].dataType)).alias(c)
            for c in df.columns
        ]
    )


def _unpivot_counts(row: DataFrame, columns: list[str], value_name: str) -> DataFrame:
    """Turn one wide row of per-column counts into (column_name, position, value) rows."""
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(i + 1).alias("position"),
            F.col(f"`{c}`").cast("bigint").alias(value_name),
        )
        for i, c in enumerate(columns)
    ]
    return row.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Missing values (NULL, or NaN in floating columns) per table and column."""
    frames = []
    for name, df in tables.items():
        d = df
        frames.append(
            _unpivot_counts(_null_counts_row(d), d.columns, "nulls").select(
                F.lit(name).alias("table_name"), "column_name", F.col("position").cast("int"), "nulls"
            )
        )
    return _union(frames)


def _distinct_expr(df: DataFrame, name: str) -> Column:
    """Exact distinct count of the present (non-NULL, non-NaN) values of one column."""
    return F.count_distinct(F.when(_present(df, name), F.col(f"`{name}`")))


def unique_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: distinct non-null count and whether it equals the row count."""
    frames = []
    for name, df in tables.items():
        d = df
        # One column at a time: a task then holds the distinct values of one column, not of all together.
        for c in d.columns:
            counts = d.agg(F.count(F.lit(1)).alias("rows"), _distinct_expr(d, c).alias("distinct_values"))
            frames.append(
                counts.select(
                    F.lit(name).alias("table_name"),
                    F.lit(c).alias("column_name"),
                    "distinct_values",
                    (F.col("distinct_values") == F.col("rows")).alias("is_unique"),
                )
            )
    return _union(frames)


# Every character that can occur in the text form of a number, boolean, date
# or timestamp ("-1.5E10", "NaN", "-Infinity", "true", "2024-01-02 03:04:05.6").
_PLAIN_TYPES = (NumericType, BooleanType, DateType, TimestampType, TimestampNTZType)
_NON_TEXT_CHARACTERS = set("0123456789+-.:E TNaInfinityruefals")


def _token_count(df: DataFrame, name: str, token: str) -> Column:
    """Values of one column whose text form contains ``token``.

    Numbers, booleans, dates and timestamps can't hold a token with characters
    that never occur in their text; such columns count as 0 without casting
    every value. All others, nested ones included, are read.
    """
    if isinstance(df.schema[name].dataType, _PLAIN_TYPES) and not set(token) <= _NON_TEXT_CHARACTERS:
        return F.lit(0).cast("bigint")
    return F.count_if(F.col(f"`{name}`").cast("string").contains(token))


def _token_counts_row(df: DataFrame, token: str) -> DataFrame:
    return df.agg(*[_token_count(df, c, token).alias(c) for c in df.columns])


def delimiter_in_values(
    tables: dict[str, DataFrame], token: str = ";"
) -> DataFrame:
    """Per table and column: how many values, as text, contain ``token``."""
    frames = []
    for name, df in tables.items():
        d = df
        frames.append(
            _unpivot_counts(_token_counts_row(d, token), d.columns, "rows_with_token").select(
                F.lit(name).alias("table_name"),
                "column_name",
                "rows_with_token",
                (F.col("rows_with_token") > 0).alias("has_token"),
            )
        )
    return _union(frames)


def audit_summary(
    tables: dict[str, DataFrame], token: str = ";"
) -> DataFrame:
    """One row per table: rows, a column -> missing count map and notes.

    Notes list, in column order, the columns whose values are all distinct
    and the columns where a value contains ``token``, joined by "; ".
    """
    frames = []
    for name, df in tables.items():
        cols = df.columns
        counts = df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.array(*[F.count_if(missing(F.col(f"`{c}`"), df.schema[c].dataType)) for c in cols]).alias("nulls"),
            F.array(*[_token_count(df, c, token) for c in cols]).alias("tokens"),
        ).first()
        # A missing value rules out that all are distinct, so only full columns are worth the distinct count.
        full = [c for c, nulls in zip(cols, counts["nulls"], strict=True) if nulls == 0]
        distinct = df.agg(*[_distinct_expr(df, c).alias(f"d{i}") for i, c in enumerate(full)], F.lit(0).alias("one_row"))
        notes = []
        for c, tokens in zip(cols, counts["tokens"], strict=True):
            if c in full:
                notes.append(F.when(F.col(f"d{full.index(c)}") == counts["rows"], F.lit(f"Column '{c}' has unique values")))
            if tokens:
                notes.append(F.lit(f"Column '{c}' contains a semicolon"))
        frames.append(
            distinct.select(
                F.lit(name).alias("table_name"),
                F.lit(counts["rows"]).cast("bigint").alias("rows"),
                F.create_map(*[x for c, n in zip(cols, counts["nulls"], strict=True) for x in (F.lit(c), F.lit(n).cast("bigint"))]).alias("null_counts"),
                F.concat_ws("; ", *notes).alias("notes"),
            )
        )
    return _union(frames)


def clean_audit_summary(clean_tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and missing values per column of each clean table."""
    frames = []
    for name, df in clean_tables.items():
        rows = df.agg(F.count(F.lit(1)).alias("rows"))
        counts = _unpivot_counts(_null_counts_row(df), df.columns, "nulls")
        frames.append(
            counts.crossJoin(F.broadcast(rows)).select(
                F.lit(name).alias("table_name"), "column_name", "rows", "nulls"
            )
        )
    return _union(frames)


def total_null_cells(tables: dict[str, DataFrame]) -> DataFrame:
    """Missing cells summed over all columns and rows, per table."""
    frames = []
    for name, df in tables.items():
        total = reduce(
            lambda a, b: a + b,
            [F.count_if(missing(F.col(f"`{c}`"), df.schema[c].dataType)) for c in df.columns],
        )
        frames.append(df.agg(total.cast("bigint").alias("null_cells")).select(F.lit(name).alias("table_name"), "null_cells"))
    return _union(frames)


def key_is_unique(df: DataFrame, key: str = "order_id") -> DataFrame:
    """Whether ``key`` identifies rows uniquely; NULL counts as one value."""
    repeated = df.groupBy(key).agg(F.count(F.lit(1)).alias("cnt")).where(F.col("cnt") > 1)
    return repeated.agg(F.count(F.lit(1)).alias("repeated_keys")).select(
        (F.col("repeated_keys") == 0).alias("is_unique"), "repeated_keys"
    )


def value_minimums(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Smallest order amount, line quantity and list price (NaN and NULL ignored)."""

    def smallest(df: DataFrame, column: str) -> DataFrame:
        v = F.col(column).cast("double")
        return df.agg(F.min(F.when(~F.isnan(v), v)).alias("min_value")).select(
            F.lit(column).alias("measure"), "min_value"
        )

    return smallest(orders, "total_amount").unionByName(smallest(items, "quantity")).unionByName(
        smallest(products, "price")
    )


# DuckDB statements over the raw tables that state each profile.
def _sql_missing(col: str, floating: bool) -> str:
    return f"({col} IS NULL OR isnan({col}))" if floating else f"({col} IS NULL)"


def _sql_present_value(col: str, floating: bool) -> str:
    return f"(CASE WHEN NOT isnan({col}) THEN {col} END)" if floating else col


TABLE_PREVIEW_SQL = (
    "SELECT * FROM shop_orders ORDER BY "
    + ", ".join(f"{c} ASC NULLS FIRST" for c, _ in RAW_COLUMNS["shop_orders"])
    + " LIMIT 5"
)

TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}" for t in RAW_COLUMNS
)

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {i + 1} AS position, "
    f"count(*) FILTER (WHERE {_sql_missing(c, fl)}) AS nulls FROM {t}"
    for t, cols in RAW_COLUMNS.items()
    for i, (c, fl) in enumerate(cols)
)

UNIQUE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(DISTINCT {_sql_present_value(c, fl)}) AS distinct_values, "
    f"count(DISTINCT {_sql_present_value(c, fl)}) = count(*) AS is_unique FROM {t}"
    for t, cols in RAW_COLUMNS.items()
    for c, fl in cols
)

DELIMITER_IN_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"count(*) FILTER (WHERE contains(CAST({c} AS VARCHAR), ';')) AS rows_with_token, "
    f"count(*) FILTER (WHERE contains(CAST({c} AS VARCHAR), ';')) > 0 AS has_token FROM {t}"
    for t, cols in RAW_COLUMNS.items()
    for c, fl in cols
)


def _raw_audit_row_sql(t: str, cols) -> str:
    keys = ", ".join(f"'{c}'" for c, _ in cols)
    values = ", ".join(f"count(*) FILTER (WHERE {_sql_missing(c, fl)})" for c, fl in cols)
    notes = []
    for c, fl in cols:
        notes.append(
            f"CASE WHEN count(DISTINCT {_sql_present_value(c, fl)}) = count(*) THEN 'Column ''{c}'' has unique values' END"
        )
        notes.append(
            f"CASE WHEN count(*) FILTER (WHERE contains(CAST({c} AS VARCHAR), ';')) > 0 "
            f"THEN 'Column ''{c}'' contains a semicolon' END"
        )
    return (
        f"SELECT '{t}' AS table_name, count(*) AS rows, map([{keys}], [{values}]) AS null_counts, "
        f"concat_ws('; ', {', '.join(notes)}) AS notes FROM {t}"
    )


RAW_AUDIT_REPORT_SQL = "\nUNION ALL\n".join(_raw_audit_row_sql(t, cols) for t, cols in RAW_COLUMNS.items())

# Columns the cleaning rules change, and how NULLs there are counted after cleaning.
_FILLED = {("sellers", "location"), ("products", "stock_quantity"), ("web_events", "product_id"), ("web_events", "seller_id")}
_PARSED = {("shop_orders", "order_date"), ("sellers", "join_date"), ("users", "registration_date")}


def _clean_null_sql(t: str, c: str, fl: bool) -> str:
    if (t, c) in _FILLED:
        return "0"
    if (t, c) in _PARSED:
        return f"count(*) FILTER (WHERE {sql_time(c)} IS NULL)"
    return f"count(*) FILTER (WHERE {_sql_missing(c, fl)})"


CLEAN_AUDIT_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
    f"CAST({_clean_null_sql(t, c, fl)} AS BIGINT) AS nulls FROM {t}"
    for t, cols in RAW_COLUMNS.items()
    for c, fl in cols
)

TOTAL_NULL_CELLS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST("
    + " + ".join(f"count(*) FILTER (WHERE {_sql_missing(c, fl)})" for c, fl in RAW_COLUMNS[t])
    + f" AS BIGINT) AS null_cells FROM {t}"
    for t in ("shop_orders", "order_items")
)

KEY_IS_UNIQUE_SQL = """SELECT count(*) = 0 AS is_unique, count(*) AS repeated_keys
FROM (SELECT order_id FROM shop_orders GROUP BY order_id HAVING count(*) > 1)"""

VALUE_MINIMUMS_SQL = """SELECT 'total_amount' AS measure, min(CASE WHEN NOT isnan(total_amount) THEN total_amount END) AS min_value FROM shop_orders
UNION ALL SELECT 'quantity', CAST(min(quantity) AS DOUBLE) FROM order_items
UNION ALL SELECT 'price', min(CASE WHEN NOT isnan(price) THEN price END) FROM products"""


# Documented links between the raw tables: (child, child column, parent, parent column).
TABLE_LINKS = (
    ("shop_orders", "user_id", "users", "user_id"),
    ("shop_orders", "seller_id", "sellers", "seller_id"),
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("products", "seller_id", "sellers", "seller_id"),
    ("web_sessions", "user_id", "users", "user_id"),
    ("web_events", "session_id", "web_sessions", "session_id"),
    ("web_events", "product_id", "products", "product_id"),
    ("web_events", "seller_id", "sellers", "seller_id"),
)

# Key value an older exporter wrote for "no key"; it counts as missing, not as an orphan.
MISSING_KEY_PLACEHOLDER = -1


def _keyed(col):
    return col.isNotNull() & (col.cast("string") != str(MISSING_KEY_PLACEHOLDER))


def referential_integrity(tables: dict[str, DataFrame], links=TABLE_LINKS) -> DataFrame:
    """Per documented link: rows that carry a key and how many point to no parent row.

    NULL keys and the -1 placeholder are missing keys and are not checked.
    The child's rows are counted per key before they meet the parent's
    distinct keys, so a hot key is one row in the join, and one join gives
    both figures.
    """
    frames = []
    for child, ccol, parent, pcol in links:
        rows = tables[child].select(F.col(ccol).alias("k")).where(_keyed(F.col("k"))).groupBy("k").agg(F.count(F.lit(1)).alias("rows"))
        parents = tables[parent].select(F.col(pcol).alias("k")).where(F.col("k").isNotNull()).distinct().withColumn("known", F.lit(True))
        frames.append(
            rows.join(parents, "k", "left")
            .agg(
                F.coalesce(F.sum("rows"), F.lit(0)).alias("keyed_rows"),
                F.coalesce(F.sum(F.when(F.col("known").isNull(), F.col("rows"))), F.lit(0)).alias("orphan_rows"),
            )
            .select(
                F.lit(child).alias("child_table"),
                F.lit(ccol).alias("child_column"),
                F.lit(parent).alias("parent_table"),
                "keyed_rows",
                "orphan_rows",
            )
        )
    return _union(frames)


REFERENTIAL_INTEGRITY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS child_table, '{cc}' AS child_column, '{p}' AS parent_table,
  count(*) AS keyed_rows,
  count(*) FILTER (WHERE {cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)) AS orphan_rows
FROM {c} WHERE {cc} IS NOT NULL AND CAST({cc} AS VARCHAR) <> '{MISSING_KEY_PLACEHOLDER}'"""
    for c, cc, p, pc in TABLE_LINKS
)
