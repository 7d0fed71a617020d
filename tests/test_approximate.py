"""Approximate queries against exact answers: the stated error bounds hold."""

import pytest
from pyspark.sql import functions as F

from tillbook.plans import jobs


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_approximate_customers_within_five_percent(spark, data_dir):
    exact = {r["month"]: r for r in jobs.topline_monthly_job(spark, data_dir).collect()}
    approx = {r["month"]: r for r in jobs.topline_monthly_approx_customers_job(spark, data_dir).collect()}
    assert exact.keys() == approx.keys()
    for month, e in exact.items():
        a = approx[month]
        assert (a["revenue"], a["orders"], a["units_sold"], a["aov"]) == (e["revenue"], e["orders"], e["units_sold"], e["aov"])
        assert abs(a["customers"] - e["customers"]) <= 0.05 * e["customers"]


def _rank_ok(sorted_values, v, p, eps=0.01):
    n = len(sorted_values)
    below = sum(1 for x in sorted_values if x < v) / n
    at_or_below = sum(1 for x in sorted_values if x <= v) / n
    return below <= p + eps and at_or_below >= p - eps


def test_approximate_order_value_percentiles_within_rank_error(spark, data_dir):
    orders = spark.read.parquet(f"{data_dir}/shop_orders.parquet")
    values = sorted(
        r[0] for r in orders.where(F.col("total_amount").isNotNull() & ~F.isnan("total_amount")).select("total_amount").collect()
    )
    got = jobs.order_value_stats_approx_job(spark, data_dir).first()
    exact = jobs.order_value_stats_job(spark, data_dir).first()
    assert got["mean"] == exact["mean"]
    # The sketch returns one of the values; reported figures are rounded to cents.
    assert _rank_ok(values, got["median"], 0.5)
    assert _rank_ok(values, got["p99"], 0.99)


def test_approximate_product_median_within_rank_error(spark, data_dir):
    exact = {r["column_name"]: r for r in jobs.product_stats_job(spark, data_dir).collect()}
    approx = {r["column_name"]: r for r in jobs.product_stats_approx_job(spark, data_dir).collect()}
    products = spark.read.parquet(f"{data_dir}/products.parquet")
    columns = {
        "stock_quantity": sorted(float(r[0] or 0) for r in products.select("stock_quantity").collect()),
        "price": sorted(r[0] for r in products.where(F.col("price").isNotNull()).select("price").collect()),
    }
    for name, values in columns.items():
        e, a = exact[name], approx[name]
        assert (a["count"], a["min"], a["max"]) == (e["count"], e["min"], e["max"])
        assert abs(a["mean"] - e["mean"]) <= 1e-9 * max(1.0, abs(e["mean"]))
        assert _rank_ok(values, a["median"], 0.5)
