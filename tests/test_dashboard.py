"""One run publishes all that the dashboard reads, for every session; a second run changes nothing."""

from collections import Counter

import pytest

from tillbook.plans import dashboard, jobs, warehouse
from tillbook.tables import read_raw_tables


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def built(request, spark, data_root, tmp_path_factory):
    data = f"{data_root}/{request.param}"
    database = f"dashboard_{request.param.replace('.', '_')}"
    raw = read_raw_tables(spark, data, dashboard.SOURCES)
    build = lambda: dashboard.build_dashboard(spark, raw, database, jobs.AS_OF, str(tmp_path_factory.getbasetemp() / database)).collect()
    return data, database, build(), build()


def test_second_run_lists_the_same(built):
    _, _, first, second = built
    assert len(first) == 16 and first == second


def test_another_session_reads_every_dataset(spark, built):
    data, database, listed, _ = built
    other = spark.newSession()
    for row in listed:
        if row.status == "rejected":
            continue
        name = {"v_rfm_segments": "rfm_segments", "v_order_anomalies": "order_anomalies"}.get(row.dataset, row.dataset)
        want = getattr(jobs, f"{name}_job")(spark, data)
        got = other.table(f"{database}.{row.dataset}")
        assert got.columns == want.columns and got.dtypes == want.dtypes, row.dataset
        assert Counter(got.collect()) == Counter(want.collect()), row.dataset


def test_findings_are_stored(spark, built):
    data, database, _, _ = built
    stored = {r["check"]: r["count"] for r in spark.table(f"{database}.{dashboard.FINDINGS}").groupBy("check").count().collect()}
    assert stored == {r["check"]: r["violations"] for r in jobs.quality_check_run_job(spark, data).collect()}


def test_refused_version_leaves_nothing_behind(spark, built, tmp_path_factory):
    _, database, listed, _ = built
    folder = tmp_path_factory.getbasetemp() / database / "_versions"
    assert not list((folder / "line_sums").glob("v*"))
    rejected = {r.dataset for r in listed if r.status == "rejected"}
    for mart in warehouse.MART_NAMES:
        assert len(list((folder / mart).glob("v*"))) == (0 if mart in rejected else 2)
