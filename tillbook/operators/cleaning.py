"""Cleaning rules for the raw tables.

Cleaning never drops, deduplicates, trims or recases a row: it removes
columns left behind by a broken CSV import, fills a few known gaps and
parses date-like text columns. Every rule is a projection, so a cleaned
table is one scan and one write with no shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillbook.functions.columns import TIMESTAMP_TEXT_PATTERN, parse_timestamp_text
from tillbook.functions.sql_text import sql_time

# Substrings that mark a column as holding dates or times (case-sensitive).
DATE_KEYWORDS = ("date", "time")


def _q(name: str):
    return F.col(f"`{name}`")


def malformed_columns(df: DataFrame, token: str = ";") -> list[str]:
    """Names of the columns whose *name* contains ``token``."""
    return [c for c in df.columns if token in c]


def drop_malformed_columns(df: DataFrame, token: str = ";") -> DataFrame:
    """Drop every column whose name contains ``token``; values are not examined."""
    bad = malformed_columns(df, token)
    return df.drop(*bad) if bad else df


def fill_seller_location(sellers: DataFrame) -> DataFrame:
    """A NULL ``location`` becomes 'unknown'; tables without the column pass through."""
    if "location" not in sellers.columns:
        return sellers
    return sellers.withColumn("location", F.coalesce(F.col("location").cast("string"), F.lit("unknown")))


def fill_product_stock(products: DataFrame) -> DataFrame:
    """A NULL ``stock_quantity`` becomes 0; the separate ``stock`` column is untouched."""
    if "stock_quantity" not in products.columns:
        return products
    return products.withColumn(
        "stock_quantity", F.coalesce(F.col("stock_quantity").cast("bigint"), F.lit(0).cast("bigint"))
    )


EVENT_KEY_COLUMNS = ("product_id", "seller_id")


def fill_event_keys(events: DataFrame) -> DataFrame:
    """NULL ``product_id`` and ``seller_id`` become the placeholder -1, typed long."""
    out = events
    for c in EVENT_KEY_COLUMNS:
        if c in out.columns:
            out = out.withColumn(c, F.coalesce(F.col(c).cast("bigint"), F.lit(-1).cast("bigint")))
    return out


def date_like_columns(df: DataFrame, keywords=DATE_KEYWORDS, columns=None) -> list[str]:
    """Text columns whose name contains one of ``keywords`` (or is listed in ``columns``), in column order.

    Name matching is a case-sensitive substring test, so it misses names such
    as ``session_start``; pass ``columns`` to name them explicitly.
    """
    listed = set(columns or ())
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, StringType)
        and (f.name in listed if columns is not None else any(k in f.name for k in keywords))
    ]


def coerce_datetime_columns(df: DataFrame, keywords=DATE_KEYWORDS, columns=None) -> DataFrame:
    """Parse each date-like text column to ``timestamp_ntz``; bad values become NULL.

    Already-parsed and non-text columns are left alone, so the rule is
    idempotent. Only the accepted layouts are parsed (see
    ``parse_timestamp_text``); there is no format guessing.
    """
    targets = set(date_like_columns(df, keywords, columns))
    if not targets:
        return df
    return df.select(
        *[parse_timestamp_text(_q(c)).alias(c) if c in targets else _q(c) for c in df.columns]
    )


def unparsable_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row: per column, the non-null, non-empty values that do not parse."""
    return df.agg(
        *[
            F.count_if(
                _q(c).isNotNull() & (_q(c) != "") & parse_timestamp_text(_q(c)).isNull()
            ).alias(c)
            for c in columns
        ]
    )


def convert_datetime_if_valid(df: DataFrame, keywords=DATE_KEYWORDS, columns=None) -> DataFrame:
    """Convert a date-like text column only if every value in it parses.

    One aggregate over the table counts the failing values of all candidate
    columns at once; columns with any failure stay text, the others become
    ``timestamp_ntz`` (empty text and NULL give NULL). Deciding the output
    schema needs that one-row answer on the driver.
    """
    candidates = date_like_columns(df, keywords, columns)
    if not candidates:
        return df
    failures = unparsable_counts(df, candidates).first().asDict()
    convert = {c for c in candidates if failures[c] == 0}
    return df.select(
        *[parse_timestamp_text(_q(c)).alias(c) if c in convert else _q(c) for c in df.columns]
    )


# The cleaning rules applied to each raw table, by table name.
def clean_table(name: str, df: DataFrame, token: str = ";", keywords=DATE_KEYWORDS) -> DataFrame:
    """Apply the fixed cleaning rules to one raw table."""
    out = drop_malformed_columns(df, token)
    if name == "sellers":
        out = fill_seller_location(out)
    elif name == "products":
        out = fill_product_stock(out)
    elif name == "web_events":
        out = fill_event_keys(out)
    return coerce_datetime_columns(out, keywords)


def clean_tables(raw: dict[str, DataFrame], token: str = ";", keywords=DATE_KEYWORDS) -> dict[str, DataFrame]:
    """The clean layer as lazy DataFrames, one per raw table."""
    return {name: clean_table(name, df, token, keywords) for name, df in raw.items()}


def _filled_cells(name: str, df: DataFrame):
    """Count of cells a fill rule changes in this raw table."""
    fill_columns = {
        "sellers": ["location"],
        "products": ["stock_quantity"],
        "web_events": list(EVENT_KEY_COLUMNS),
    }.get(name, [])
    present = [c for c in fill_columns if c in df.columns]
    if not present:
        return F.lit(0).cast("bigint")
    return reduce(lambda a, b: a + b, [F.count_if(_q(c).isNull()) for c in present]).cast("bigint")


def cleaning_report(raw: dict[str, DataFrame], token: str = ";", keywords=DATE_KEYWORDS) -> DataFrame:
    """Per raw table: rows, columns after cleaning, dropped columns, filled cells, parsed columns."""
    frames = []
    for name, df in raw.items():
        dropped = malformed_columns(df, token)
        kept = drop_malformed_columns(df, token)
        converted = date_like_columns(kept, keywords)
        frames.append(
            df.agg(F.count(F.lit(1)).alias("rows"), _filled_cells(name, kept).alias("filled_cells")).select(
                F.lit(name).alias("table_name"),
                "rows",
                F.lit(len(kept.columns)).alias("columns"),
                F.array(*[F.lit(c) for c in dropped]).cast("array<string>").alias("dropped_columns"),
                "filled_cells",
                F.array(*[F.lit(c) for c in converted]).cast("array<string>").alias("converted_columns"),
            )
        )
    return reduce(lambda a, b: a.unionByName(b), frames)


__all__ = [
    "DATE_KEYWORDS",
    "TIMESTAMP_TEXT_PATTERN",
    "clean_table",
    "clean_tables",
    "cleaning_report",
    "coerce_datetime_columns",
    "convert_datetime_if_valid",
    "date_like_columns",
    "drop_malformed_columns",
    "fill_event_keys",
    "fill_product_stock",
    "fill_seller_location",
]


# DuckDB statements over the raw tables that state what each rule returns.
DROP_MALFORMED_COLUMNS_SQL = "SELECT * FROM sellers"
FILL_SELLER_LOCATION_SQL = (
    "SELECT seller_id, seller_name, coalesce(location, 'unknown') AS location, rating, city, join_date FROM sellers"
)
FILL_PRODUCT_STOCK_SQL = (
    "SELECT product_id, seller_id, product_name, category, price, "
    "CAST(coalesce(stock_quantity, 0) AS BIGINT) AS stock_quantity, stock FROM products"
)
FILL_EVENT_KEYS_SQL = (
    "SELECT event_id, session_id, event_type, event_timestamp, "
    "CAST(coalesce(product_id, -1) AS BIGINT) AS product_id, CAST(coalesce(seller_id, -1) AS BIGINT) AS seller_id "
    "FROM web_events"
)
COERCE_DATETIME_COLUMNS_SQL = (
    f"SELECT order_id, user_id, {sql_time('order_date')} AS order_date, status, seller_id, total_amount FROM shop_orders"
)

_REPORT = {
    # table: (columns after cleaning, filled-cell count expression, converted columns)
    "shop_orders": (6, "0", ["order_date"]),
    "order_items": (5, "0", []),
    "products": (7, "count(*) FILTER (WHERE stock_quantity IS NULL)", []),
    "sellers": (6, "count(*) FILTER (WHERE location IS NULL)", ["join_date"]),
    "users": (7, "0", ["registration_date"]),
    "web_sessions": (8, "0", []),
    "web_events": (6, "count(*) FILTER (WHERE product_id IS NULL) + count(*) FILTER (WHERE seller_id IS NULL)", []),
}


def _sql_list(names) -> str:
    return "CAST([" + ", ".join(f"'{n}'" for n in names) + "] AS VARCHAR[])"


CLEANING_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows, {cols} AS columns, {_sql_list([])} AS dropped_columns, "
    f"CAST({filled} AS BIGINT) AS filled_cells, {_sql_list(conv)} AS converted_columns FROM {t}"
    for t, (cols, filled, conv) in _REPORT.items()
)

CLEAN_LAYER_BUILD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows, {cols} AS columns, 'written' AS status FROM {t}"
    for t, (cols, _, _) in _REPORT.items()
)

TABLE_LAYOUT_REWRITE_SQL = (
    f"SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS order_month FROM ({COERCE_DATETIME_COLUMNS_SQL})"
)
