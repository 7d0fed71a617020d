"""All that the dashboard reads, brought up to date in one run.

A run writes new versions of everything and switches readers table by table, so it can be stopped at any
point and started again. Readers in any session see the published versions under the same names throughout.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators import marts, model, quality, rfm
from tillbook.operators.cleaning import clean_table
from tillbook.plans.views import VIEW_STATEMENTS, define_catalog_views
from tillbook.plans.warehouse import ANALYTICS_LAYER_BUILD_SQL, MART_NAMES, database_location, new_versions, publish, write_version
from tillbook.sources.catalog import ensure_database, quote, read_database

#: The raw tables that the dashboard is made of.
SOURCES = ("shop_orders", "order_items", "products", "sellers")
#: The stored results of the quality checks, and the customer segments behind ``v_rfm_segments``.
FINDINGS, SEGMENTS = "quality_findings", "customer_segments"


def _published(spark: SparkSession, rows: DataFrame, database: str, name: str) -> DataFrame:
    path, stored = write_version(spark, rows, database_location(spark, database), name)
    publish(spark, database, name, path)
    return stored


def quality_findings(checks: dict[str, DataFrame]) -> DataFrame:
    """(check, finding): every row that a check returns, as JSON."""
    rows = [found.select(F.lit(name).alias("check"), F.to_json(F.struct("*")).alias("finding")) for name, found in checks.items()]
    return reduce(DataFrame.unionByName, rows)


def build_dashboard(spark: SparkSession, raw: dict[str, DataFrame], database: str, as_of=None, location: str | None = None, threshold: int = 50) -> DataFrame:
    """(dataset, kind, rows, status) of the eight views and eight marts that ``database`` offers afterwards.

    The cleaned tables go to ``<database>_clean``. Marts are rebuilt from them with recency as of ``as_of`` (default
    today) and published unless a key repeats; such a mart is 'rejected' and an earlier version stays. Views are
    defined for every session, customer segments and order anomalies (gaps of ``threshold`` PLN or more) included.
    What the quality checks find in the new marts, rejected ones too, is stored in ``quality_findings``.
    """
    ensure_database(spark, database, location)
    root, clean_database = database_location(spark, database), f"{database}_clean"
    ensure_database(spark, clean_database, f"{root}/_clean")
    for name in SOURCES:
        _published(spark, clean_table(name, raw[name]), clean_database, name)
    clean = read_database(spark, clean_database, SOURCES)
    define_catalog_views(spark, clean_database, database, threshold)

    listed, built = [], {}
    # Orders come last: should their version be refused, it is still there for the checks.
    names = sorted(MART_NAMES, key=lambda name: name == "order_facts")
    for mart, path, stored, rows, unique in new_versions(spark, clean, root, names, as_of):
        if unique:
            publish(spark, database, mart, path)
        listed.append((mart, "mart", rows, "published" if unique else "rejected"))
        built[mart] = stored
        if len(built) == len(names):
            checks = quality.all_checks(built, clean["shop_orders"], clean["order_items"], model.fact_orders(clean["shop_orders"]))
            _published(spark, quality_findings(checks), database, FINDINGS)
    _published(spark, rfm.rfm_segments(rfm.rfm_scores(built["customer_summary"])), database, SEGMENTS)
    spark.sql(f"CREATE OR REPLACE VIEW {quote(database)}.v_rfm_segments AS SELECT * FROM {quote(database)}.{SEGMENTS}")
    for view in (*VIEW_STATEMENTS, "v_rfm_segments"):
        listed.append((view, "view", spark.table(f"{quote(database)}.{view}").count(), "published"))
    return spark.createDataFrame(sorted(listed), "dataset string, kind string, rows bigint, status string")


# What a build lists, as a DuckDB statement over the raw tables.
DASHBOARD_BUILD_SQL = f"""SELECT mart AS dataset, 'mart' AS kind, rows, CASE action WHEN 'created' THEN 'published' ELSE action END AS status
FROM ({ANALYTICS_LAYER_BUILD_SQL})
UNION ALL """ + "\nUNION ALL\n".join(
    f"SELECT '{view}', 'view', (SELECT count(*) FROM ({statement})), 'published'"
    for view, statement in {
        "v_orders": model.V_ORDERS_SQL,
        "v_order_items": model.V_ORDER_ITEMS_SQL,
        "v_products": model.V_PRODUCTS_SQL,
        "v_sellers": model.V_SELLERS_SQL,
        "fact_orders": model.FACT_ORDERS_SQL,
        "fact_items": model.FACT_ITEMS_SQL,
        "v_order_anomalies": marts.ORDER_ANOMALIES_SQL,
        "v_rfm_segments": rfm.RFM_SEGMENTS_SQL,
    }.items()
)
