"""Names and loading of the raw marketplace tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The seven raw tables of the marketplace export, in the order they are audited.
RAW_TABLES = (
    "shop_orders",
    "order_items",
    "products",
    "sellers",
    "users",
    "web_sessions",
    "web_events",
)


def table_path(data_dir: str, name: str) -> str:
    """Location of one raw table (a Parquet file or folder) inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily read one raw table; nothing is scanned until an action runs."""
    return spark.read.parquet(table_path(data_dir, name))


def read_raw_tables(spark: SparkSession, data_dir: str, names=RAW_TABLES) -> dict[str, DataFrame]:
    """Lazily read the raw tables into a name -> DataFrame mapping (insertion ordered)."""
    return {name: read_table(spark, data_dir, name) for name in names}


# Columns of each raw table in stored order, with the floating ones (where
# NaN counts as missing) marked True. Used to state audit results in SQL.
RAW_COLUMNS = {
    "shop_orders": [("order_id", False), ("user_id", False), ("order_date", False), ("status", False),
                    ("seller_id", False), ("total_amount", True)],
    "order_items": [("order_item_id", False), ("order_id", False), ("product_id", False), ("quantity", False),
                    ("line_total", True)],
    "products": [("product_id", False), ("seller_id", False), ("product_name", False), ("category", False),
                 ("price", True), ("stock_quantity", False), ("stock", False)],
    "sellers": [("seller_id", False), ("seller_name", False), ("location", False), ("rating", True),
                ("city", False), ("join_date", False)],
    "users": [("user_id", False), ("first_name", False), ("last_name", False), ("email", False), ("city", False),
              ("registration_date", False), ("is_active", False)],
    "web_sessions": [("session_id", False), ("user_id", False), ("device_type", False), ("session_start", False),
                     ("session_end", False), ("duration_seconds", False), ("pages_viewed", False),
                     ("traffic_source", False)],
    "web_events": [("event_id", False), ("session_id", False), ("event_type", False), ("event_timestamp", False),
                   ("product_id", False), ("seller_id", False)],
}
