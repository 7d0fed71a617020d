"""Runnable jobs: each reads the raw tables from a folder and returns its result.

Every function here takes ``(spark, data_dir)``, where ``data_dir`` holds
one Parquet table per raw table (``shop_orders.parquet`` and so on), and
returns a DataFrame. Jobs that store tables write them under a fresh folder
of the shared checkpoint root (see ``tillbook.session``), so runs never
collide. Report parameters are pinned to the values the dashboard uses: as
of 2025-08-08 for recency, a 2025-07-01 cutoff for the monthly AOV chart,
a 50 PLN anomaly threshold and top-10 rankings.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators import accounts, allocation, attribution, audit, baskets, cleaning, demand, marts, model, quality, quarantine, reporting, retention, rfm, stats, visits
from tillbook.plans import dashboard, layers, layout, warehouse
from tillbook.session import ensure_checkpoint_dir, new_work_dir, remove_folder
from tillbook.sources import catalog, csv
from tillbook.streaming import clicks
from tillbook.streaming import events as events_stream
from tillbook.streaming import orders as orders_stream
from tillbook.streaming.sources import parquet_stream, table_files
from tillbook.tables import RAW_TABLES, read_raw_tables, read_table

AS_OF = _dt.date(2025, 8, 8)
THROUGH = _dt.date(2025, 7, 1)
ANOMALY_THRESHOLD = 50
TOP_N = 10


def _raw(spark, data_dir, *names):
    return [read_table(spark, data_dir, n) for n in names]


def _facts(spark, data_dir):
    orders, items, products = _raw(spark, data_dir, "shop_orders", "order_items", "products")
    return model.fact_orders(orders), model.fact_items(items, products), products


def _database(purpose: str) -> str:
    return f"tillbook_{purpose}_{uuid.uuid4().hex[:10]}"


def _stored(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh folder and read it back: the 'stored' version of a mart."""
    path = new_work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)


# ---- sources and sinks ---------------------------------------------------------


def csv_table_scan_job(spark, data_dir):
    """Export sellers as CSV with a byte-order mark and read the folder back with its schema."""
    (sellers,) = _raw(spark, data_dir, "sellers")
    out = new_work_dir(spark, "csv-scan")
    layers.export_tables_csv(spark, {"sellers": sellers}, out, bom=True)
    return csv.csv_scan(spark, f"{out}/sellers", sellers.schema)


def table_replace_job(spark, data_dir):
    """Store products in a database (created if missing), replacing any earlier table; return it read back."""
    (products,) = _raw(spark, data_dir, "products")
    return catalog.replace_table(products, _database("replace"), "products", new_work_dir(spark, "replace"))


def raw_csv_export_job(spark, data_dir):
    """Attach the raw tables to a catalog database, discover them and export each as CSV."""
    db = _database("raw")
    catalog.attach_parquet_tables(spark, data_dir, db, RAW_TABLES, new_work_dir(spark, "raw-db"))
    return layers.export_raw_csv(spark, db, new_work_dir(spark, "raw-csv"))


def raw_audit_report_job(spark, data_dir):
    """Audit every raw table and save the summary as CSV."""
    return layers.raw_audit_report(read_raw_tables(spark, data_dir), new_work_dir(spark, "audit") + "/summary")


def clean_layer_build_job(spark, data_dir):
    """Clean the raw tables into a fresh clean database and return the manifest."""
    return layers.build_clean_layer(spark, _raw_readers(spark, data_dir), _database("clean"), new_work_dir(spark, "clean"))


def _raw_readers(spark, data_dir):
    """A function for each raw table that opens it, so that a missing one stops only its own step."""
    return {name: partial(read_table, spark, data_dir, name) for name in RAW_TABLES}


def _built_clean_layer(spark, data_dir):
    db = _database("clean")
    layers.build_clean_layer(spark, _raw_readers(spark, data_dir), db, new_work_dir(spark, "clean"))
    return db, layers.clean_layer(spark, db)


def clean_csv_export_job(spark, data_dir):
    """Build the clean layer, then export every clean table as CSV without a byte-order mark."""
    db, _ = _built_clean_layer(spark, data_dir)
    return layers.export_clean_csv(spark, db, new_work_dir(spark, "clean-csv"))


def analytics_layer_build_job(spark, data_dir):
    """Build the clean layer and a fresh analytics layer over it."""
    source, clean = _built_clean_layer(spark, data_dir)
    return warehouse.build_analytics(
        spark, clean, _database("analytics"), reset=True, location=new_work_dir(spark, "analytics"), as_of=AS_OF, clean_database=source
    )


def mart_refresh_job(spark, data_dir):
    """Build the analytics layer, then refresh every mart from the current clean layer."""
    source, clean = _built_clean_layer(spark, data_dir)
    db = _database("analytics")
    warehouse.build_analytics(
        spark, clean, db, reset=True, location=new_work_dir(spark, "analytics"), as_of=AS_OF, clean_database=source
    )
    return warehouse.refresh_marts(spark, clean, db, as_of=AS_OF)


def dashboard_build_job(spark, data_dir):
    """From the raw tables to everything the dashboard reads, in one run."""
    raw = read_raw_tables(spark, data_dir, dashboard.SOURCES)
    return dashboard.build_dashboard(spark, raw, _database("dashboard"), AS_OF, new_work_dir(spark, "dashboard"), ANOMALY_THRESHOLD)


def _stored_marts(spark, data_dir, names):
    """Build and store the named marts (without a grain gate, so checks can see repeats)."""
    fo, fi, products = _facts(spark, data_dir)
    (sellers,) = _raw(spark, data_dir, "sellers")
    builders = {
        "topline_monthly": lambda: marts.topline_monthly(fo, fi),
        "order_facts": lambda: marts.order_facts(fo, fi),
        "product_units": lambda: marts.product_units(fo, fi, products),
        "seller_units": lambda: marts.seller_units(fo, fi, products, sellers),
        "customer_summary": lambda: marts.customer_summary(fo, AS_OF),
    }
    return {n: _stored(spark, builders[n](), n.replace("_", "-")) for n in names}, fo


def quality_check_run_job(spark, data_dir):
    """Run every quality check over freshly stored marts; list the checks that fire."""
    stored, fo = _stored_marts(
        spark, data_dir, ["topline_monthly", "order_facts", "product_units", "seller_units", "customer_summary"]
    )
    (orders, items) = _raw(spark, data_dir, "shop_orders", "order_items")
    clean_orders = cleaning.clean_table("shop_orders", orders)
    checks = quality.all_checks(stored, clean_orders, items, fo)
    return quality_run_summary(checks)


def quality_run_summary(checks: dict[str, DataFrame]) -> DataFrame:
    """One row per check that returned rows: its name and how many."""
    counts = None
    for name, df in checks.items():
        c = df.agg(F.count(F.lit(1)).alias("violations")).select(F.lit(name).alias("check"), "violations")
        counts = c if counts is None else counts.unionByName(c)
    return counts.where(F.col("violations") > 0)


def table_layout_rewrite_job(spark, data_dir):
    """Rewrite the clean orders partitioned by order month, bucketed by order id, sorted by user."""
    (orders,) = _raw(spark, data_dir, "shop_orders")
    return layout.layout_orders(
        spark, cleaning.clean_table("shop_orders", orders), _database("layout"), "orders", new_work_dir(spark, "layout")
    )


def rfm_segment_build_job(spark, data_dir):
    """From raw orders to a stored, grain-checked customer summary and a stored segment table."""
    (orders,) = _raw(spark, data_dir, "shop_orders")
    return build_rfm_segments(spark, orders, _database("rfm"), AS_OF, new_work_dir(spark, "rfm"))


def build_rfm_segments(spark, orders: DataFrame, database: str, as_of=None, location: str | None = None) -> DataFrame:
    """Clean orders, store the customer summary (grain checked), score, label and store segments."""
    catalog.ensure_database(spark, database, location)
    fo = model.fact_orders(cleaning.clean_table("shop_orders", orders))
    summary = warehouse.store_mart(spark, marts.customer_summary(fo, as_of), database, "customer_summary")
    segments = rfm.rfm_segments(rfm.rfm_scores(summary))
    return warehouse.store_mart(spark, segments, database, "rfm_segments", ["user_id"])


# ---- streams -------------------------------------------------------------------


def events_stream_clean_job(spark, data_dir):
    """Stream web events through the key-filling rule into a clean events table."""
    (events,) = _raw(spark, data_dir, "web_events")
    work = new_work_dir(spark, "events-stream")
    stream = parquet_stream(spark, table_files(data_dir, "web_events"), events.schema)
    events_stream.start_events_clean(stream, f"{work}/table", f"{work}/progress").awaitTermination()
    return spark.read.parquet(f"{work}/table")


def orders_stream_monthly_revenue_job(spark, data_dir):
    """Stream orders into a continuously updated monthly revenue table."""
    (orders,) = _raw(spark, data_dir, "shop_orders")
    work = new_work_dir(spark, "orders-stream")
    stream = parquet_stream(spark, table_files(data_dir, "shop_orders"), orders.schema)
    orders_stream.start_snapshots(
        orders_stream.monthly_revenue_updates(stream), f"{work}/table", f"{work}/progress"
    ).awaitTermination()
    return orders_stream.monthly_revenue_table(spark, f"{work}/table")


def orders_stream_critical_nulls_job(spark, data_dir):
    """Stream orders into continuously updated missing-value counts."""
    (orders,) = _raw(spark, data_dir, "shop_orders")
    work = new_work_dir(spark, "nulls-stream")
    stream = parquet_stream(spark, table_files(data_dir, "shop_orders"), orders.schema)
    orders_stream.start_snapshots(
        orders_stream.critical_null_updates(stream), f"{work}/table", f"{work}/progress"
    ).awaitTermination()
    return orders_stream.critical_nulls_table(spark, f"{work}/table")


def _click_streams(spark, data_dir):
    return [parquet_stream(spark, table_files(data_dir, n), read_table(spark, data_dir, n).schema) for n in ("web_sessions", "web_events")]


def visits_with_events_live_job(spark, data_dir):
    """Stream visits and clicks and join them as they arrive."""
    work = new_work_dir(spark, "visits-stream")
    clicks.start_events_with_visits(*_click_streams(spark, data_dir), f"{work}/table", f"{work}/progress").awaitTermination()
    return clicks.events_with_visits(spark, f"{work}/table")


def abandoned_carts_live_job(spark, data_dir):
    """Stream visits and clicks into the list of abandoned carts, as it is once all visits are over."""
    work = new_work_dir(spark, "carts-stream")
    clicks.start_carts(*_click_streams(spark, data_dir), f"{work}/table", f"{work}/progress").awaitTermination()
    return clicks.abandoned_carts(spark.read.parquet(f"{work}/table"))


# ---- audit and cleaning ----------------------------------------------------------


def table_preview_job(spark, data_dir):
    """First five orders by order id (then every other column), for a quick look at raw values."""
    (orders,) = _raw(spark, data_dir, "shop_orders")
    order = [F.col(c).asc_nulls_first() for c in orders.columns]
    return audit.table_preview(orders, 5, order)


def table_row_counts_job(spark, data_dir):
    """Exact row count of every raw table."""
    return audit.table_row_counts(read_raw_tables(spark, data_dir))


def null_profile_job(spark, data_dir):
    """Missing values (NULL, or NaN in floating columns) per raw table and column."""
    return audit.null_profile(read_raw_tables(spark, data_dir))


def unique_columns_job(spark, data_dir):
    """Per raw table and column: distinct values and whether every row is distinct."""
    return audit.unique_columns(read_raw_tables(spark, data_dir))


def delimiter_in_values_job(spark, data_dir):
    """Per raw table and column: values whose text holds the CSV delimiter ';'."""
    return audit.delimiter_in_values(read_raw_tables(spark, data_dir))


def clean_audit_summary_job(spark, data_dir):
    """Rows and missing values per column after cleaning, to confirm the rules worked."""
    return audit.clean_audit_summary(cleaning.clean_tables(read_raw_tables(spark, data_dir)))


def total_null_cells_job(spark, data_dir):
    """Total missing cells of the orders and order-lines tables."""
    orders, items = _raw(spark, data_dir, "shop_orders", "order_items")
    return audit.total_null_cells({"shop_orders": orders, "order_items": items})


def referential_integrity_job(spark, data_dir):
    """Orphan keys along every documented link between the raw tables."""
    return audit.referential_integrity(read_raw_tables(spark, data_dir))


def key_is_unique_job(spark, data_dir):
    """Whether order_id identifies orders uniquely, and how many ids repeat."""
    (orders,) = _raw(spark, data_dir, "shop_orders")
    return audit.key_is_unique(orders, "order_id")


def value_minimums_job(spark, data_dir):
    """Smallest order amount, line quantity and list price, to reveal negatives and zeros."""
    return audit.value_minimums(*_raw(spark, data_dir, "shop_orders", "order_items", "products"))


def drop_malformed_columns_job(spark, data_dir):
    """Sellers without columns whose names hold ';' (left by broken CSV imports)."""
    return cleaning.drop_malformed_columns(*_raw(spark, data_dir, "sellers"))


def fill_seller_location_job(spark, data_dir):
    """Sellers with missing locations shown as 'unknown'."""
    return cleaning.fill_seller_location(*_raw(spark, data_dir, "sellers"))


def fill_product_stock_job(spark, data_dir):
    """Products with missing stock_quantity set to 0 (stock untouched)."""
    return cleaning.fill_product_stock(*_raw(spark, data_dir, "products"))


def fill_event_keys_job(spark, data_dir):
    """Web events with missing product and seller ids set to -1."""
    return cleaning.fill_event_keys(*_raw(spark, data_dir, "web_events"))


def coerce_datetime_columns_job(spark, data_dir):
    """Orders with order_date parsed to a timestamp; unparsable values become NULL."""
    return cleaning.coerce_datetime_columns(*_raw(spark, data_dir, "shop_orders"))


def convert_datetime_if_valid_job(spark, data_dir):
    """Sellers with join_date parsed only if every value parses, else left as text."""
    return cleaning.convert_datetime_if_valid(*_raw(spark, data_dir, "sellers"))


def cleaning_report_job(spark, data_dir):
    """Per raw table: rows, columns, dropped columns, filled cells and parsed date columns."""
    return cleaning.cleaning_report(read_raw_tables(spark, data_dir))


# ---- views, facts and marts ------------------------------------------------------


def v_orders_job(spark, data_dir):
    """Typed orders: parsed order time and the amount as money."""
    return model.v_orders(*_raw(spark, data_dir, "shop_orders"))


def v_order_items_job(spark, data_dir):
    """Typed order lines: order, product and integer quantity."""
    return model.v_order_items(*_raw(spark, data_dir, "order_items"))


def v_products_job(spark, data_dir):
    """Typed products with the list price as money."""
    return model.v_products(*_raw(spark, data_dir, "products"))


def v_sellers_job(spark, data_dir):
    """Sellers with 'unknown' for missing locations."""
    return model.v_sellers(*_raw(spark, data_dir, "sellers"))


def fact_orders_job(spark, data_dir):
    """Order fact: every order row, missing amounts counted as 0."""
    return model.fact_orders(*_raw(spark, data_dir, "shop_orders"))


def fact_items_job(spark, data_dir):
    """Line fact: lines of known products with price and estimated revenue."""
    return model.fact_items(*_raw(spark, data_dir, "order_items", "products"))


def topline_monthly_job(spark, data_dir):
    """Monthly revenue, orders, customers, units and average order value."""
    fo, fi, _ = _facts(spark, data_dir)
    return marts.topline_monthly(fo, fi)


def topline_monthly_approx_customers_job(spark, data_dir):
    """Monthly topline with a sketch-based customer count for very large volumes."""
    fo, fi, _ = _facts(spark, data_dir)
    return marts.topline_monthly(fo, fi, approx_customers=True)


def order_facts_job(spark, data_dir):
    """Per order row: date, amount, units, weekday and hour."""
    fo, fi, _ = _facts(spark, data_dir)
    return marts.order_facts(fo, fi)


def product_units_job(spark, data_dir):
    """Per sold product: units and first/last sale date."""
    fo, fi, products = _facts(spark, data_dir)
    return marts.product_units(fo, fi, products)


def seller_units_job(spark, data_dir):
    """Per seller of the products sold: units, distinct orders and customers."""
    fo, fi, products = _facts(spark, data_dir)
    (sellers,) = _raw(spark, data_dir, "sellers")
    return marts.seller_units(fo, fi, products, sellers)


def customer_summary_job(spark, data_dir):
    """Per customer: orders, spend, average order value, first/last order and recency."""
    fo, _, _ = _facts(spark, data_dir)
    return marts.customer_summary(fo, AS_OF)


def cohorts_monthly_job(spark, data_dir):
    """Distinct buyers per month of first order and month of activity."""
    fo, _, _ = _facts(spark, data_dir)
    return marts.cohorts_monthly(fo)


def product_est_revenue_job(spark, data_dir):
    """Per product: estimated revenue (quantity x list price)."""
    _, fi, products = _facts(spark, data_dir)
    return marts.product_est_revenue(fi, products)


def dim_date_job(spark, data_dir):
    """Calendar from the first to the last order date with report attributes."""
    fo, _, _ = _facts(spark, data_dir)
    return marts.dim_date(fo)


def order_anomalies_job(spark, data_dir):
    """Orders whose paid total is at least 50 PLN away from their line estimate."""
    fo, fi, _ = _facts(spark, data_dir)
    return marts.order_anomalies(fo, fi, ANOMALY_THRESHOLD)


def rfm_scores_job(spark, data_dir):
    """Recency, frequency and monetary values with global quintile scores."""
    fo, _, _ = _facts(spark, data_dir)
    return rfm.rfm_scores(marts.customer_summary(fo, AS_OF))


def rfm_segments_job(spark, data_dir):
    """RFM scores with their segment labels."""
    return rfm.rfm_segments(rfm_scores_job(spark, data_dir))


# ---- checks ----------------------------------------------------------------------


def check_critical_nulls_job(spark, data_dir):
    """Missing order dates and amounts in the clean orders."""
    (orders,) = _raw(spark, data_dir, "shop_orders")
    return quality.check_critical_nulls(cleaning.clean_table("shop_orders", orders))


def check_duplicate_keys_job(spark, data_dir):
    """Repeated keys in the stored order, product, seller and customer marts."""
    stored, _ = _stored_marts(spark, data_dir, ["order_facts", "product_units", "seller_units", "customer_summary"])
    return quality.check_duplicate_keys(
        stored["order_facts"], stored["product_units"], stored["seller_units"], stored["customer_summary"]
    )


def check_monthly_revenue_job(spark, data_dir):
    """Stored monthly revenue that differs from the order fact."""
    fo, fi, _ = _facts(spark, data_dir)
    return quality.check_monthly_revenue(_stored(spark, marts.topline_monthly(fo, fi), "topline"), fo)


def check_product_units_job(spark, data_dir):
    """Stored product units that differ from the raw order lines."""
    fo, fi, products = _facts(spark, data_dir)
    (items,) = _raw(spark, data_dir, "order_items")
    return quality.check_product_units(_stored(spark, marts.product_units(fo, fi, products), "product-units"), items)


def check_month_count_job(spark, data_dir):
    """Stored topline row count against the distinct order months."""
    fo, fi, _ = _facts(spark, data_dir)
    return quality.check_month_count(_stored(spark, marts.topline_monthly(fo, fi), "topline"), fo)


def revenue_consistency_job(spark, data_dir):
    """Order revenue against line totals x quantity, within 5%."""
    return quality.revenue_consistency(*_raw(spark, data_dir, "shop_orders", "order_items"))


def enforce_mart_grain_job(spark, data_dir):
    """Publish the order facts mart only if no order id repeats; return the repeated ids."""
    fo, fi, _ = _facts(spark, data_dir)
    database, key = _database("grain"), quality.MART_KEYS["order_facts"]
    catalog.ensure_database(spark, database, new_work_dir(spark, "grain"))
    path, stored = warehouse.write_version(spark, marts.order_facts(fo, fi), warehouse.database_location(spark, database), "order_facts")
    ensure_checkpoint_dir(spark)
    repeated = quality.grain_violations(stored, key).checkpoint()
    if repeated.isEmpty():
        warehouse.publish(spark, database, "order_facts", path)
    else:
        remove_folder(spark, path)
    return repeated


def raw_rows_quarantine_job(spark, data_dir):
    """Faulty raw rows of orders, lines and products with their reasons; they and the accepted rows are stored apart."""
    tables = read_raw_tables(spark, data_dir, quarantine.KEYS)
    return quarantine.quarantine_raw_rows(spark, tables, _database("quarantine"), new_work_dir(spark, "quarantine"))


# ---- report measures and datasets ------------------------------------------------


def revenue_measure_job(spark, data_dir):
    """Revenue per 'YYYY-MM' month label (the report's revenue measure)."""
    # Order amounts and dates are those of the order facts; the line units
    # that order_facts adds are not needed here, so the line join is skipped.
    fo, _, _ = _facts(spark, data_dir)
    return reporting.revenue_measure(fo, by=["yyyymm"])


def revenue_prev_month_job(spark, data_dir):
    """Each month's revenue, the previous calendar month's, and the change."""
    fo, _, _ = _facts(spark, data_dir)
    return reporting.revenue_prev_month(fo)


def segment_revenue_trend_job(spark, data_dir):
    """Monthly revenue of each customer segment, the month before and the change."""
    fo, _, _ = _facts(spark, data_dir)
    return reporting.segment_revenue_trend(fo, rfm_segments_job(spark, data_dir))


def events_funnel_monthly_job(spark, data_dir):
    """Visits per month that viewed a product, added to the cart, began checkout and purchased."""
    return visits.events_funnel_monthly(*_raw(spark, data_dir, "web_sessions", "web_events"))


def traffic_source_revenue_job(spark, data_dir):
    """Orders and revenue by the traffic source of the buyer's last visit before the order."""
    return visits.traffic_source_revenue(*_raw(spark, data_dir, "shop_orders", "web_sessions"))


def traffic_source_attribution_job(spark, data_dir):
    """Order revenue credited to all traffic sources on the way to it, by the orders that would be lost without each."""
    return attribution.traffic_source_attribution(*_raw(spark, data_dir, "shop_orders", "web_sessions"))


def allocated_product_revenue_job(spark, data_dir):
    """What customers paid, divided among the products in their orders."""
    return allocation.allocated_product_revenue(*_raw(spark, data_dir, "shop_orders", "order_items", "products"))


def duplicate_customer_accounts_job(spark, data_dir):
    """Accounts that share an email address, with their combined orders and spend."""
    users, orders = _raw(spark, data_dir, "users", "shop_orders")
    return accounts.duplicate_customer_accounts(users, model.fact_orders(orders))


def selected_product_job(spark, data_dir):
    """Product page title for product 1."""
    (products,) = _raw(spark, data_dir, "products")
    return reporting.selected_product(model.v_products(products), F.col("product_id") == 1)


def overview_kpis_job(spark, data_dir):
    """Headline revenue, orders, customers, units and average order value."""
    fo, fi, _ = _facts(spark, data_dir)
    return reporting.overview_kpis(fo, fi)


def segment_activity_job(spark, data_dir):
    """Customers, orders, spend and mean recency per RFM segment."""
    return reporting.segment_activity(rfm_segments_job(spark, data_dir))


def top_n_ranking_job(spark, data_dir):
    """Top 10 products by units sold."""
    fo, fi, products = _facts(spark, data_dir)
    pu = marts.product_units(fo, fi, products)
    return reporting.top_n(
        pu, "units_sold", TOP_N, "product_id", columns=["product_id", "product_name", "category", "units_sold"]
    )


def customer_retention_curve_job(spark, data_dir):
    """How long customers take to order again, allowing for those still away."""
    return retention.customer_retention_curve(model.fact_orders(*_raw(spark, data_dir, "shop_orders")), AS_OF)


def category_demand_shifts_job(spark, data_dir):
    """When daily sales of each category moved lastingly to another level."""
    return demand.category_demand_shifts(*_facts(spark, data_dir))


def products_bought_together_job(spark, data_dir):
    """The five products bought with each product more often than chance explains."""
    return baskets.products_bought_together(*_raw(spark, data_dir, "order_items", "products"))


def seller_performance_distribution_job(spark, data_dir):
    """Sellers binned by units sold (10 bins)."""
    return reporting.seller_performance_distribution(seller_units_job(spark, data_dir), 10)


def category_share_job(spark, data_dir):
    """Each category's units and share of all units."""
    return reporting.category_share(product_units_job(spark, data_dir))


def discrepancy_histogram_job(spark, data_dir):
    """Flagged orders binned by their gap (20 bins)."""
    return reporting.discrepancy_histogram(order_anomalies_job(spark, data_dir), 20)


def customer_drillthrough_job(spark, data_dir):
    """Orders of customer 1 with date, amount and units."""
    fo, fi, _ = _facts(spark, data_dir)
    return reporting.customer_drillthrough(reporting.orders_of_customer(fo, fi, 1), 1)


def product_drillthrough_job(spark, data_dir):
    """Order lines of product 1 with the order's date and buyer."""
    fo, fi, _ = _facts(spark, data_dir)
    return reporting.product_drillthrough(fi, marts.order_facts(fo, fi), 1)


def seller_drillthrough_job(spark, data_dir):
    """Order lines of every product of seller 1."""
    fo, fi, products = _facts(spark, data_dir)
    return reporting.seller_drillthrough(fi, marts.order_facts(fo, fi), products, 1)


# ---- exploratory statistics ------------------------------------------------------


def order_value_histogram_job(spark, data_dir):
    """Order amounts in 40 equal-width bins."""
    return stats.order_value_histogram(*_raw(spark, data_dir, "shop_orders"), bins=40)


def order_value_density_job(spark, data_dir):
    """Kernel density of order amounts on 200 points, scaled to the histogram."""
    return stats.order_value_density(*_raw(spark, data_dir, "shop_orders"), points=200, bins=40)


def monthly_revenue_aov_job(spark, data_dir):
    """Monthly revenue, paid orders and average order value up to 2025-07."""
    return stats.monthly_revenue_aov(*_raw(spark, data_dir, "shop_orders"), through=THROUGH)


def monthly_revenue_job(spark, data_dir):
    """Revenue per month over all dated orders."""
    return stats.monthly_revenue(*_raw(spark, data_dir, "shop_orders"))


def top_products_by_name_job(spark, data_dir):
    """Top 10 product names by units, same-named products merged."""
    return stats.top_products_by_name(*_raw(spark, data_dir, "order_items", "products"), n=TOP_N)


def top_sellers_by_name_job(spark, data_dir):
    """Top 10 seller names by units of their products."""
    return stats.top_sellers_by_name(*_raw(spark, data_dir, "order_items", "products", "sellers"), n=TOP_N)


def top_products_by_id_job(spark, data_dir):
    """Top 10 product ids by units, then named."""
    return stats.top_products_by_id(*_raw(spark, data_dir, "order_items", "products"), n=TOP_N)


def top_sellers_by_id_job(spark, data_dir):
    """Top 10 sellers by units of their products, with their details."""
    return stats.top_sellers_by_id(*_raw(spark, data_dir, "order_items", "products", "sellers"), n=TOP_N)


def orders_per_user_histogram_job(spark, data_dir):
    """Customers binned by their number of orders (30 bins)."""
    return stats.orders_per_user_histogram(*_raw(spark, data_dir, "shop_orders"), bins=30)


def product_stats_job(spark, data_dir):
    """Count, mean, exact median, min and max of stock_quantity and price."""
    return stats.product_stats(*_raw(spark, data_dir, "products"))


def product_stats_approx_job(spark, data_dir):
    """Product statistics with a sketch-based median."""
    return stats.product_stats(*_raw(spark, data_dir, "products"), approx_accuracy=10000)


def order_value_stats_job(spark, data_dir):
    """Mean, exact median and 99th percentile of order amounts."""
    return stats.order_value_stats(*_raw(spark, data_dir, "shop_orders"))


def order_value_stats_approx_job(spark, data_dir):
    """Order amount statistics with sketch-based percentiles."""
    return stats.order_value_stats(*_raw(spark, data_dir, "shop_orders"), approx_accuracy=10000)
