"""Setting faulty raw rows aside, with the reasons, so that the rest can be analysed.

Whole rows are compared with NULL equal to NULL and NaN equal to NaN. Equal rows are counted before they
are shuffled, and keys are counted on distinct rows, so neither a row nor a key that stands on a large
share of the table gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.columns import as_timestamp, missing
from tillbook.functions.sql_text import sql_time
from tillbook.sources.catalog import ensure_database, quote
from tillbook.tables import RAW_COLUMNS

#: The key of each tested table and the columns whose values must be there and not negative.
KEYS = {"shop_orders": "order_id", "order_items": "order_item_id", "products": "product_id"}
AMOUNTS = {"shop_orders": "total_amount", "order_items": "quantity", "products": "price"}


def raw_row_faults(name: str, table: DataFrame) -> dict[str, Column]:
    """The tests of single rows of one raw table: reason -> condition that is true for a faulty row."""
    amount = AMOUNTS[name]
    faults = {amount: missing(amount, table.schema[amount].dataType) | (F.col(amount) < 0)}
    return ({"order_date": as_timestamp(table, "order_date").isNull()} if name == "shop_orders" else {}) | faults


def with_reasons(table: DataFrame, key: str, faults: dict[str, Column], reasons: str = "reasons") -> DataFrame:
    """Every row of ``table`` with an array of the reasons to set it aside, empty for a sound row.

    Besides ``faults`` there are 'copy', for all but one of a set of equal rows, and 'conflict', for every row
    whose key also stands on a different row. NULL counts as a key like any other. ``reasons`` names the new
    column and must not be one of the table's.
    """
    columns = [F.col(f"`{c}`") for c in table.columns]
    distinct = table.groupBy(*columns).agg(F.count(F.lit(1)).alias("__rows"))
    shared = distinct.groupBy(F.col(f"`{key}`").alias("__key")).agg(F.count(F.lit(1)).alias("__kinds")).where("__kinds > 1")
    marked = distinct.join(shared, F.col(f"`{key}`").eqNullSafe(F.col("__key")), "left")
    each = marked.withColumn("__copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "__rows")))
    found = [F.when(condition, F.lit(reason)) for reason, condition in faults.items()]
    found += [F.when(F.col("__copy") > 1, F.lit("copy")), F.when(F.col("__kinds").isNotNull(), F.lit("conflict"))]
    return each.select(*columns, F.array_compact(F.array(*found)).alias(reasons))


def split_table(spark: SparkSession, name: str, marked: DataFrame, database: str, folder: str) -> tuple[DataFrame, DataFrame]:
    """Store a marked table as ``database.name``, its sound rows with their own columns, and ``name_quarantine``, the others with reasons.

    The rows are written once, in two folders below ``folder``, and each table reads one of them.
    """
    marked.withColumn("faulty", F.size("reasons") > 0).write.partitionBy("faulty").parquet(f"{folder}/{name}")
    ensure_database(spark, database, f"{folder}/database")
    for table, faulty, schema in ((name, "false", marked.drop("reasons").schema), (f"{name}_quarantine", "true", marked.schema)):
        spark.catalog.createTable(f"{quote(database)}.{quote(table)}", f"{folder}/{name}/faulty={faulty}", "parquet", schema)
    return spark.table(f"{quote(database)}.{quote(name)}"), spark.table(f"{quote(database)}.{quote(name + '_quarantine')}")


def quarantine_raw_rows(spark: SparkSession, tables: dict[str, DataFrame], database: str, folder: str) -> DataFrame:
    """(table_name, row_key, reason) per faulty row and reason; stores the accepted and the quarantined rows of each table."""
    listed = None
    for name, table in tables.items():
        _, aside = split_table(spark, name, with_reasons(table, KEYS[name], raw_row_faults(name, table)), database, folder)
        rows = aside.select(F.lit(name).alias("table_name"), F.col(KEYS[name]).cast("string").alias("row_key"), F.explode("reasons").alias("reason"))
        listed = rows if listed is None else listed.unionByName(rows)
    return listed


def _faulty_sql(name: str) -> str:
    key, amount = KEYS[name], AMOUNTS[name]
    columns = ", ".join(c for c, _ in RAW_COLUMNS[name])
    floating = dict(RAW_COLUMNS[name])[amount]
    tests = {amount: f"{amount} IS NULL OR {amount} < 0" + (f" OR isnan({amount})" if floating else "")}
    if name == "shop_orders":
        tests["order_date"] = f"{sql_time('order_date')} IS NULL"
    tests |= {"copy": "copy > 1", "conflict": f"{key} IN (SELECT {key} FROM (SELECT DISTINCT * FROM {name}) GROUP BY {key} HAVING count(*) > 1)"}
    rows = f"(SELECT *, row_number() OVER (PARTITION BY {columns}) AS copy FROM {name})"
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, CAST({key} AS VARCHAR) AS row_key, '{reason}' AS reason FROM {rows} WHERE {test}" for reason, test in tests.items()
    )


# What the quarantine lists, as a DuckDB statement over the raw tables.
RAW_ROWS_QUARANTINE_SQL = "\nUNION ALL\n".join(map(_faulty_sql, KEYS))
