"""Every job with a DuckDB statement returns the same rows as the statement."""

import pytest

from tests.compare import duckdb_over, rows_equal
from tillbook.plans import jobs
from tillbook.plans.oracle import reference_sql

STATEMENTS = reference_sql()
# The JDBC scan needs a database loaded first; it has its own test.
NAMES = sorted(n for n in STATEMENTS if hasattr(jobs, f"{n}_job"))


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def tables(request, data_root):
    data_dir = f"{data_root}/{request.param}"
    return data_dir, duckdb_over(data_dir)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_statement(spark, tables, name):
    data_dir, con = tables
    got = getattr(jobs, f"{name}_job")(spark, data_dir).collect()
    want = con.execute(STATEMENTS[name]).fetchall()
    ok, msg = rows_equal(got, want)
    assert ok, f"{name}: {msg}"
