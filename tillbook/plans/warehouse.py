"""The analytics layer: typed views, facts and versioned stored marts.

Marts are stored as immutable Parquet versions under the database folder
(``<root>/<mart>/<version>``). A catalog table points at the published
version; publishing a new version is one catalog update (``ALTER TABLE ...
SET LOCATION``), so readers see either the whole old mart or the whole new
one, never a half-written folder. Every version is checked for a repeated
key before it is published, and previous versions are kept. A refresh that
stops part way leaves unpublished folders only; running it again writes
fresh versions and finishes the switch.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import marts as M
from tillbook.operators.model import fact_items, fact_orders, v_order_items, v_orders, v_products, v_sellers
from tillbook.operators.quality import MART_KEYS, grain_violations
from tillbook.plans.views import define_catalog_views
from tillbook.session import remove_folder
from tillbook.sources.catalog import ensure_database, quote

# The stored marts, in build order.
MART_NAMES = (
    "topline_monthly",
    "order_facts",
    "product_units",
    "seller_units",
    "customer_summary",
    "cohorts_monthly",
    "product_est_revenue",
    "dim_date",
)

# Versions that are written at the same time.
AT_ONCE = 3

# Repeated keys that a refusal names.
REPORTED_KEYS = 3

BUILD_MANIFEST = "mart string, rows bigint, action string"
REFRESH_MANIFEST = "mart string, rows bigint, outcome string"


def define_views(clean: dict[str, DataFrame], prefix: str = "") -> dict[str, DataFrame]:
    """The typed views and facts over the clean tables, registered as temporary views.

    ``prefix`` namespaces the view names (for several warehouses in one session).
    """
    views = {
        "v_orders": v_orders(clean["shop_orders"]),
        "v_order_items": v_order_items(clean["order_items"]),
        "v_products": v_products(clean["products"]),
        "v_sellers": v_sellers(clean["sellers"]),
        "fact_orders": fact_orders(clean["shop_orders"]),
        "fact_items": fact_items(clean["order_items"], clean["products"]),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(f"{prefix}{name}")
    return views


@dataclass
class Joined:
    """Orders and lines joined once and stored, for all marts of a build to read."""

    order_units: DataFrame
    sales: DataFrame
    folders: list[str]


def store_joined(spark: SparkSession, clean: dict[str, DataFrame], root: str) -> Joined:
    """Join the orders and lines of ``clean`` and store the result in folders that the caller removes after its build."""
    fo, fi = fact_orders(clean["shop_orders"]), fact_items(clean["order_items"], clean["products"])
    with ThreadPoolExecutor(AT_ONCE) as pool:
        units = pool.submit(write_version, spark, M.order_units(fo, fi), root, "order_units")
        lines = pool.submit(write_version, spark, M.sales(fo, fi), root, "sales")
    (units_path, order_units), (sales_path, sales) = units.result(), lines.result()
    return Joined(order_units, sales, [units_path, sales_path])


def mart_queries(clean: dict[str, DataFrame], as_of=None, joined: Joined | None = None) -> dict[str, DataFrame]:
    """Each mart's defining query over the clean tables, as lazy DataFrames.

    ``joined`` may give the stored joins of these tables, to read instead of joining them for each mart.
    """
    fo = fact_orders(clean["shop_orders"])
    fi = fact_items(clean["order_items"], clean["products"])
    order_units, sales = (joined.order_units, joined.sales) if joined else (M.order_units(fo, fi), M.sales(fo, fi))
    products, sellers = clean["products"], clean["sellers"]
    return {
        "topline_monthly": M.topline_of(order_units),
        "order_facts": M.order_facts_of(order_units),
        "product_units": M.product_units_of(sales, products),
        "seller_units": M.seller_units_of(sales, fo, products, sellers),
        "customer_summary": M.customer_summary(fo, as_of),
        "cohorts_monthly": M.cohorts_monthly(fo),
        "product_est_revenue": M.product_est_revenue(fi, products),
        "dim_date": M.dim_date(fo),
    }


def database_location(spark: SparkSession, database: str) -> str:
    return spark.catalog.getDatabase(database).locationUri.rstrip("/")


def table_exists(spark: SparkSession, database: str, name: str) -> bool:
    return spark.catalog.tableExists(f"{database}.{name}")


def _new_version_path(root: str, mart: str) -> str:
    return f"{root}/_versions/{mart}/v{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"


def write_version(spark: SparkSession, df: DataFrame, root: str, mart: str) -> tuple[str, DataFrame]:
    """Write a new immutable version of a mart and return its path and its stored rows."""
    path = _new_version_path(root, mart)
    df.write.mode("errorifexists").parquet(path)
    return path, spark.read.parquet(path)


def publish(spark: SparkSession, database: str, mart: str, path: str) -> None:
    """Point the catalog table of ``mart`` at the version in ``path``."""
    full = f"{quote(database)}.{quote(mart)}"
    if table_exists(spark, database, mart):
        spark.sql(f"ALTER TABLE {full} SET LOCATION '{path}'")
    else:
        spark.sql(f"CREATE TABLE {full} USING parquet LOCATION '{path}'")
    spark.catalog.refreshTable(full)


def _grain_ok(stored: DataFrame, mart: str) -> bool:
    return grain_violations(stored, MART_KEYS[mart]).limit(1).count() == 0


def new_versions(spark: SparkSession, clean: dict[str, DataFrame], root: str, names, as_of=None) -> Iterator[tuple[str, str, DataFrame, int, bool]]:
    """Write a version of each named mart: (mart, path, stored rows, their number, whether its key is unique).

    Orders and lines are joined once for all of them, and a few marts are written at a time, so that executors have
    work while the last tasks of one end. After a version has been handled, it is removed if its key repeats, as
    nobody may publish it.
    """
    joined = store_joined(spark, clean, root)
    queries = mart_queries(clean, as_of, joined)

    def written(mart: str) -> tuple[str, str, DataFrame, int, bool]:
        path, stored = write_version(spark, queries[mart], root, mart)
        return mart, path, stored, stored.count(), _grain_ok(stored, mart)

    with ThreadPoolExecutor(AT_ONCE) as pool:
        for version in pool.map(written, names):
            yield version
            _, path, _, _, unique = version
            if not unique:
                remove_folder(spark, path)
    for folder in joined.folders:
        remove_folder(spark, folder)


def _laid_out(spark: SparkSession, clean: dict[str, DataFrame], database: str, buckets: int | None):
    """The clean tables, with orders and lines bucketed by order id when ``buckets`` is given."""
    if not buckets:
        return clean
    from tillbook.plans.layout import layout_tables

    root = database_location(spark, database)
    return layout_tables(spark, clean, f"{database}_layout", location=f"{root}/_layout", buckets=buckets)


def build_analytics(
    spark: SparkSession,
    clean: dict[str, DataFrame],
    database: str,
    reset: bool = False,
    location: str | None = None,
    as_of=None,
    layout_buckets: int | None = None,
    clean_database: str | None = None,
) -> DataFrame:
    """Define the views and store every mart that does not exist yet.

    With ``clean_database``, the database that stores the clean tables, the
    views are defined in the analytics database for every session to query;
    without it they are temporary and carry the database's name as a prefix.

    With ``reset`` the analytics database is dropped first. Each new mart is
    written as a version and published only when its key is unique; a mart
    with a repeated key is marked 'rejected' and not published. With
    ``layout_buckets`` the clean orders and lines are first stored bucketed by
    order id, so the marts join them without shuffling either table.
    """
    if reset:
        spark.sql(f"DROP DATABASE IF EXISTS {quote(database)} CASCADE")
        spark.sql(f"DROP DATABASE IF EXISTS {quote(database + '_layout')} CASCADE")
    ensure_database(spark, database, location)
    root = database_location(spark, database)
    clean = _laid_out(spark, clean, database, layout_buckets)
    if clean_database:
        define_catalog_views(spark, clean_database, database)
    else:
        define_views(clean, prefix=f"{database}_")
    manifest = []
    kept = [mart for mart in MART_NAMES if table_exists(spark, database, mart)]
    for mart in kept:
        manifest.append((mart, spark.table(f"{quote(database)}.{quote(mart)}").count(), "kept"))
    new = [mart for mart in MART_NAMES if mart not in kept]
    for mart, path, _, rows, unique in new_versions(spark, clean, root, new, as_of) if new else ():
        if unique:
            publish(spark, database, mart, path)
        manifest.append((mart, rows, "created" if unique else "rejected"))
    manifest.sort(key=lambda row: MART_NAMES.index(row[0]))
    return spark.createDataFrame(manifest, BUILD_MANIFEST)


def refresh_marts(
    spark: SparkSession,
    clean: dict[str, DataFrame],
    database: str,
    as_of=None,
    marts=MART_NAMES,
    layout_buckets: int | None = None,
) -> DataFrame:
    """Recompute every mart (the calendar included) and switch readers per mart.

    A version whose key repeats is 'rejected' and the previous version stays
    published; otherwise it is 'switched'. Old versions are kept.
    ``layout_buckets`` works as in ``build_analytics``.
    """
    ensure_database(spark, database)
    root = database_location(spark, database)
    clean = _laid_out(spark, clean, database, layout_buckets)
    manifest = []
    for mart, path, _, rows, unique in new_versions(spark, clean, root, marts, as_of):
        if unique:
            publish(spark, database, mart, path)
        manifest.append((mart, rows, "switched" if unique else "rejected"))
    return spark.createDataFrame(manifest, REFRESH_MANIFEST)


def stored_marts(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    """The published marts of ``database``."""
    return {
        m: spark.table(f"{quote(database)}.{quote(m)}")
        for m in MART_NAMES
        if table_exists(spark, database, m)
    }


def store_mart(spark: SparkSession, df: DataFrame, database: str, mart: str, keys: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new version of ``mart``, publish it if its key is unique, and return it.

    Raises ``GrainViolation`` with some of the keys when any repeats; then nothing is published or left behind.
    """
    from tillbook.operators.quality import GrainViolation

    ensure_database(spark, database)
    root = database_location(spark, database)
    path, stored = write_version(spark, df, root, mart)
    keys = keys or MART_KEYS[mart]
    if repeated := grain_violations(stored, keys).limit(REPORTED_KEYS).collect():
        remove_folder(spark, path)
        raise GrainViolation(f"{mart}: repeated {keys}, such as {[tuple(r)[:-1] for r in repeated]}")
    publish(spark, database, mart, path)
    return spark.table(f"{quote(database)}.{quote(mart)}")


def _manifest_sql(action_ok: str) -> str:
    from tillbook.operators import marts as sqlm

    statements = {
        "topline_monthly": sqlm.TOPLINE_MONTHLY_SQL,
        "order_facts": sqlm.ORDER_FACTS_SQL,
        "product_units": sqlm.PRODUCT_UNITS_SQL,
        "seller_units": sqlm.SELLER_UNITS_SQL,
        "customer_summary": sqlm.CUSTOMER_SUMMARY_SQL,
        "cohorts_monthly": sqlm.COHORTS_MONTHLY_SQL,
        "product_est_revenue": sqlm.PRODUCT_EST_REVENUE_SQL,
        "dim_date": sqlm.DIM_DATE_SQL,
    }
    parts = []
    for mart, sql in statements.items():
        keys = MART_KEYS[mart]
        not_null = " AND ".join(f"{k} IS NOT NULL" for k in keys)
        parts.append(
            f"SELECT '{mart}' AS mart, (SELECT count(*) FROM ({sql})) AS rows, "
            f"CASE WHEN EXISTS (SELECT 1 FROM ({sql}) WHERE {not_null} GROUP BY {', '.join(keys)} HAVING count(*) > 1) "
            f"THEN 'rejected' ELSE '{action_ok}' END AS action"
        )
    return "\nUNION ALL\n".join(parts)


# DuckDB statements stating the manifests of a fresh build and of a refresh.
ANALYTICS_LAYER_BUILD_SQL = _manifest_sql("created")
MART_REFRESH_SQL = _manifest_sql("switched").replace(" AS action", " AS outcome")
