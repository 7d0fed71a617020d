"""DuckDB SQL that states what each query returns, for testing the Spark jobs.

The statements live next to the operators they describe; this module only
gathers them by query name. They run over the raw tables registered as
views under their own names, with the same pinned report parameters as the
jobs in ``tillbook.plans.jobs``. Queries whose result depends on the run
(output paths) or is approximate by design have no statement.
"""

from __future__ import annotations

from tillbook.operators import accounts, allocation, audit, baskets, cleaning, marts, model, quality, quarantine, reporting, retention, rfm, stats, visits
from tillbook.plans import dashboard, warehouse
from tillbook.streaming import clicks


def reference_sql() -> dict[str, str]:
    return {
        "csv_table_scan": "SELECT * FROM sellers",
        "table_replace": "SELECT * FROM products",
        "table_preview": audit.TABLE_PREVIEW_SQL,
        "table_row_counts": audit.TABLE_ROW_COUNTS_SQL,
        "null_profile": audit.NULL_PROFILE_SQL,
        "unique_columns": audit.UNIQUE_COLUMNS_SQL,
        "delimiter_in_values": audit.DELIMITER_IN_VALUES_SQL,
        "clean_audit_summary": audit.CLEAN_AUDIT_SUMMARY_SQL,
        "total_null_cells": audit.TOTAL_NULL_CELLS_SQL,
        "key_is_unique": audit.KEY_IS_UNIQUE_SQL,
        "referential_integrity": audit.REFERENTIAL_INTEGRITY_SQL,
        "value_minimums": audit.VALUE_MINIMUMS_SQL,
        "raw_audit_report": audit.RAW_AUDIT_REPORT_SQL,
        "drop_malformed_columns": cleaning.DROP_MALFORMED_COLUMNS_SQL,
        "fill_seller_location": cleaning.FILL_SELLER_LOCATION_SQL,
        "fill_product_stock": cleaning.FILL_PRODUCT_STOCK_SQL,
        "fill_event_keys": cleaning.FILL_EVENT_KEYS_SQL,
        "coerce_datetime_columns": cleaning.COERCE_DATETIME_COLUMNS_SQL,
        "cleaning_report": cleaning.CLEANING_REPORT_SQL,
        "clean_layer_build": cleaning.CLEAN_LAYER_BUILD_SQL,
        "table_layout_rewrite": cleaning.TABLE_LAYOUT_REWRITE_SQL,
        "events_stream_clean": cleaning.FILL_EVENT_KEYS_SQL,
        "visits_with_events_live": clicks.VISITS_WITH_EVENTS_SQL,
        "abandoned_carts_live": clicks.ABANDONED_CARTS_SQL,
        "v_orders": model.V_ORDERS_SQL,
        "v_order_items": model.V_ORDER_ITEMS_SQL,
        "v_products": model.V_PRODUCTS_SQL,
        "v_sellers": model.V_SELLERS_SQL,
        "fact_orders": model.FACT_ORDERS_SQL,
        "fact_items": model.FACT_ITEMS_SQL,
        "topline_monthly": marts.TOPLINE_MONTHLY_SQL,
        "order_facts": marts.ORDER_FACTS_SQL,
        "product_units": marts.PRODUCT_UNITS_SQL,
        "seller_units": marts.SELLER_UNITS_SQL,
        "customer_summary": marts.CUSTOMER_SUMMARY_SQL,
        "cohorts_monthly": marts.COHORTS_MONTHLY_SQL,
        "product_est_revenue": marts.PRODUCT_EST_REVENUE_SQL,
        "dim_date": marts.DIM_DATE_SQL,
        "order_anomalies": marts.ORDER_ANOMALIES_SQL,
        "analytics_layer_build": warehouse.ANALYTICS_LAYER_BUILD_SQL,
        "dashboard_build": dashboard.DASHBOARD_BUILD_SQL,
        "mart_refresh": warehouse.MART_REFRESH_SQL,
        "rfm_scores": rfm.RFM_SCORES_SQL,
        "rfm_segments": rfm.RFM_SEGMENTS_SQL,
        "rfm_segment_build": rfm.RFM_SEGMENTS_SQL,
        "check_critical_nulls": quality.CHECK_CRITICAL_NULLS_SQL,
        "orders_stream_critical_nulls": quality.CHECK_CRITICAL_NULLS_SQL,
        "check_duplicate_keys": quality.CHECK_DUPLICATE_KEYS_SQL,
        "check_monthly_revenue": quality.CHECK_MONTHLY_REVENUE_SQL,
        "check_product_units": quality.CHECK_PRODUCT_UNITS_SQL,
        "check_month_count": quality.CHECK_MONTH_COUNT_SQL,
        "revenue_consistency": quality.REVENUE_CONSISTENCY_SQL,
        "enforce_mart_grain": quality.ENFORCE_MART_GRAIN_SQL,
        "quality_check_run": quality.QUALITY_CHECK_RUN_SQL,
        "revenue_measure": reporting.REVENUE_MEASURE_SQL,
        "revenue_prev_month": reporting.REVENUE_PREV_MONTH_SQL,
        "segment_revenue_trend": reporting.SEGMENT_REVENUE_TREND_SQL,
        "events_funnel_monthly": visits.EVENTS_FUNNEL_MONTHLY_SQL,
        "traffic_source_revenue": visits.TRAFFIC_SOURCE_REVENUE_SQL,
        "allocated_product_revenue": allocation.ALLOCATED_PRODUCT_REVENUE_SQL,
        "duplicate_customer_accounts": accounts.DUPLICATE_CUSTOMER_ACCOUNTS_SQL,
        "raw_rows_quarantine": quarantine.RAW_ROWS_QUARANTINE_SQL,
        "products_bought_together": baskets.PRODUCTS_BOUGHT_TOGETHER_SQL,
        "customer_retention_curve": retention.CUSTOMER_RETENTION_CURVE_SQL,
        "selected_product": reporting.SELECTED_PRODUCT_SQL,
        "overview_kpis": reporting.OVERVIEW_KPIS_SQL,
        "segment_activity": reporting.SEGMENT_ACTIVITY_SQL,
        "top_n_ranking": reporting.TOP_N_RANKING_SQL,
        "seller_performance_distribution": reporting.SELLER_PERFORMANCE_DISTRIBUTION_SQL,
        "category_share": reporting.CATEGORY_SHARE_SQL,
        "discrepancy_histogram": reporting.DISCREPANCY_HISTOGRAM_SQL,
        "customer_drillthrough": reporting.CUSTOMER_DRILLTHROUGH_SQL,
        "product_drillthrough": reporting.PRODUCT_DRILLTHROUGH_SQL,
        "seller_drillthrough": reporting.SELLER_DRILLTHROUGH_SQL,
        "order_value_histogram": stats.ORDER_VALUE_HISTOGRAM_SQL,
        "order_value_density": stats.ORDER_VALUE_DENSITY_SQL,
        "monthly_revenue_aov": stats.MONTHLY_REVENUE_AOV_SQL,
        "monthly_revenue": stats.MONTHLY_REVENUE_SQL,
        "orders_stream_monthly_revenue": stats.MONTHLY_REVENUE_SQL,
        "top_products_by_name": stats.TOP_PRODUCTS_BY_NAME_SQL,
        "top_sellers_by_name": stats.TOP_SELLERS_BY_NAME_SQL,
        "top_products_by_id": stats.TOP_PRODUCTS_BY_ID_SQL,
        "top_sellers_by_id": stats.TOP_SELLERS_BY_ID_SQL,
        "orders_per_user_histogram": stats.ORDERS_PER_USER_HISTOGRAM_SQL,
        "product_stats": stats.PRODUCT_STATS_SQL,
        "order_value_stats": stats.ORDER_VALUE_STATS_SQL,
    }
