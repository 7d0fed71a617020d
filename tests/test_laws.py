"""Laws that tie the marts and reports together, checked on the odd tables."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tillbook.operators import cleaning, marts, model, reporting
from tillbook.plans import jobs
from tillbook.tables import read_raw_tables


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


def _total(df, col):
    return df.agg(F.sum(col)).first()[0]


def test_revenue_agrees_across_marts(spark, odd):
    fo = jobs.fact_orders_job(spark, odd)
    total = _total(fo, "total_amount")
    top = jobs.topline_monthly_job(spark, odd)
    assert _total(top, "revenue") == total
    assert _total(jobs.order_facts_job(spark, odd), "total_amount") == total
    assert _total(jobs.customer_summary_job(spark, odd), "total_spend") == total
    kpi = jobs.overview_kpis_job(spark, odd).first()
    assert kpi["revenue"] == total and kpi["orders"] == _total(top, "orders")
    assert kpi["units_sold"] == _total(top, "units_sold")
    measure = jobs.revenue_measure_job(spark, odd)
    assert _total(measure, "revenue") == total


def test_cohort_laws(spark, odd):
    cohorts = jobs.cohorts_monthly_job(spark, odd)
    assert cohorts.where(F.col("order_month") < F.col("cohort_month")).count() == 0
    diagonal = _total(cohorts.where(F.col("order_month") == F.col("cohort_month")), "users")
    fo = jobs.fact_orders_job(spark, odd)
    dated_users = fo.where(F.col("user_id").isNotNull() & F.col("order_date").isNotNull()).select("user_id").distinct().count()
    assert diagonal == dated_users


def test_bins_add_up(spark, odd):
    orders = spark.read.parquet(f"{odd}/shop_orders.parquet")
    values = orders.where(F.col("total_amount").isNotNull() & ~F.isnan("total_amount")).count()
    assert _total(jobs.order_value_histogram_job(spark, odd), "orders") == values
    users = orders.where(F.col("user_id").isNotNull()).select("user_id").distinct().count()
    assert _total(jobs.orders_per_user_histogram_job(spark, odd), "users") == users
    sellers = jobs.seller_units_job(spark, odd).count()
    assert _total(jobs.seller_performance_distribution_job(spark, odd), "sellers") == sellers
    flagged = jobs.order_anomalies_job(spark, odd)
    assert _total(jobs.discrepancy_histogram_job(spark, odd), "orders") == flagged.count()
    assert flagged.where(F.abs("diff") < 50).count() == 0


def test_rfm_laws(spark, odd):
    seg = jobs.rfm_segments_job(spark, odd).collect()
    n = len(seg)
    for score in ("r_score", "f_score", "m_score"):
        sizes = Counter(r[score] for r in seg)
        assert max(sizes.values()) - min(sizes.values()) <= 1 and sum(sizes.values()) == n
    assert all(r["rfm_total"] == r["r_score"] + r["f_score"] + r["m_score"] for r in seg)
    labels = {"Champions", "Loyal", "Big Spenders", "Potential Loyalist", "At Risk", "Regular"}
    assert {r["rfm_segment"] for r in seg} <= labels
    activity = jobs.segment_activity_job(spark, odd)
    assert _total(activity, "customers") == n
    assert _total(activity, "spend") == _total(jobs.fact_orders_job(spark, odd), "total_amount")


def test_category_shares_add_to_one(spark, odd):
    shares = [r["share"] for r in jobs.category_share_job(spark, odd).collect()]
    assert abs(sum(shares) - 1.0) < 1e-9


def test_cleaning_is_idempotent_and_keeps_rows(spark, odd):
    raw = read_raw_tables(spark, odd)
    for name, df in raw.items():
        once = cleaning.clean_table(name, df)
        twice = cleaning.clean_table(name, once)
        assert once.count() == df.count()
        assert once.schema == twice.schema
        assert once.exceptAll(twice).count() == 0


def test_checks_are_silent_on_fresh_marts_and_fire_on_stale_ones(spark, odd):
    orders = spark.read.parquet(f"{odd}/shop_orders.parquet")
    items = spark.read.parquet(f"{odd}/order_items.parquet")
    products = spark.read.parquet(f"{odd}/products.parquet")
    fo, fi = model.fact_orders(orders), model.fact_items(items, products)
    fresh = marts.topline_monthly(fo, fi)
    from tillbook.operators import quality

    assert quality.check_monthly_revenue(fresh, fo).count() == 0
    stale_orders = orders.where(~F.col("order_id").endswith("0"))
    stale = marts.topline_monthly(model.fact_orders(stale_orders), fi)
    assert quality.check_monthly_revenue(stale, fo).count() > 0
    dropped_month = fresh.where(F.col("month") != F.lit("2025-08-01").cast("date"))
    assert quality.check_month_count(dropped_month.where(F.col("month").isNotNull()), fo).count() == 1


def test_drillthroughs_follow_their_entity(spark, odd):
    of = jobs.order_facts_job(spark, odd)
    mine = jobs.customer_drillthrough_job(spark, odd)
    assert mine.count() == of.where(F.col("user_id") == 1).count()
    ranged = reporting.customer_drillthrough(of, 1, reporting.order_date_range("2025-01-01", "2025-03-31"))
    assert ranged.where(F.col("order_date").isNull()).count() == 0
    lines = jobs.product_drillthrough_job(spark, odd)
    fi = jobs.fact_items_job(spark, odd).where(F.col("product_id") == 1)
    assert lines.count() >= fi.count()
