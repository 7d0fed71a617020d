"""Plan properties that matter at scale."""

import pytest

from tillbook.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["topline_monthly", "order_facts", "product_units", "seller_units", "cohorts_monthly",
     "order_anomalies", "order_value_density", "null_profile", "unique_columns"],
)
def test_no_python_in_the_plan(spark, data_root, name):
    plan = _plan(getattr(jobs, f"{name}_job")(spark, f"{data_root}/sf0.001"))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan


def test_rfm_scores_do_not_use_a_global_window(spark, data_root):
    plan = _plan(jobs.rfm_scores_job(spark, f"{data_root}/sf0.001"))
    assert "ntile" not in plan.lower()


def test_drillthrough_filter_reaches_the_scan(spark, data_root):
    plan = _plan(jobs.product_drillthrough_job(spark, f"{data_root}/sf0.001"))
    assert "EqualTo(product_id,1)" in plan


def test_scans_read_only_needed_columns(spark, data_root):
    plan = _plan(jobs.topline_monthly_job(spark, f"{data_root}/sf0.001"))
    assert "line_total" not in plan and "status" not in plan


def test_distinct_values_are_counted_column_by_column(spark):
    from tillbook.operators.audit import unique_columns

    found = unique_columns({"t": spark.createDataFrame([(1, "a"), (2, "a")], "id int, name string")})
    # Several columns in one aggregate would copy every row for each and hold all their values together.
    assert "Expand" not in _plan(found)
    assert sorted((r.column_name, r.distinct_values, r.is_unique) for r in found.collect()) == [("id", 2, True), ("name", 1, False)]


def test_paths_to_orders_are_followed_once(spark):
    from tillbook.operators.attribution import source_steps

    orders = spark.createDataFrame([], "user_id bigint, order_date string, total_amount double")
    sessions = spark.createDataFrame([], "session_id string, user_id bigint, session_start timestamp_ntz, traffic_source string")
    plan = source_steps(orders, sessions)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("unix_date") == 2  # once for visits, once for orders


def test_marts_of_a_build_read_joins_made_once(spark, data_root, scratch):
    from tillbook.plans import warehouse
    from tillbook.tables import read_raw_tables

    clean = read_raw_tables(spark, f"{data_root}/sf0.001")
    queries = warehouse.mart_queries(clean, "2025-08-08", warehouse.store_joined(spark, clean, scratch))
    for mart in ("topline_monthly", "order_facts", "product_units", "seller_units"):
        assert not [f for f in queries[mart].inputFiles() if "order_items" in f], mart
        assert _plan(queries[mart]).count("Exchange hashpartitioning(order_id") <= (2 if mart == "seller_units" else 0), mart
