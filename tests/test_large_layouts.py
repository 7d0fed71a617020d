"""Tables stored as folders of files, missing tables, and values that time zones or rounding could change."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillbook.operators.audit import delimiter_in_values
from tillbook.operators.marts import customer_summary
from tillbook.plans import jobs
from tillbook.sources.csv import csv_scan, write_csv
from tillbook.tables import RAW_TABLES, read_table


@pytest.fixture
def folders(spark, data_root, scratch):
    """The event and order tables as folders of three files each; no other table."""
    for name in ("web_events", "shop_orders"):
        read_table(spark, f"{data_root}/sf0.001", name).repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_streams_read_tables_stored_as_folders(spark, data_root, folders):
    single = f"{data_root}/sf0.001"
    for job in (jobs.events_stream_clean_job, jobs.orders_stream_monthly_revenue_job, jobs.orders_stream_critical_nulls_job):
        # Sums of doubles differ in their last digits with the order of the rows.
        a, b = (df.select(*(F.round(c, 2).alias(c) if t == "double" else c for c, t in df.dtypes)) for df in (job(spark, single), job(spark, folders)))
        assert a.count() == b.count() > 0
        assert a.exceptAll(b).count() == 0


def test_clean_layer_reports_missing_tables_and_writes_the_others(spark, folders):
    status = {r["table_name"]: r["status"] for r in jobs.clean_layer_build_job(spark, folders).collect()}
    assert status == {name: "written" if name in ("web_events", "shop_orders") else "failed" for name in RAW_TABLES}


def test_times_without_a_zone_survive_csv_in_any_session_zone(spark, scratch):
    zone = spark.conf.get("spark.sql.session.timeZone")
    # The clocks of this zone skip 02:30 on that day.
    spark.conf.set("spark.sql.session.timeZone", "Europe/Warsaw")
    try:
        times = spark.createDataFrame([(1, "2025-03-30 02:30:00"), (2, "2025-03-30 02:30:00.5"), (3, None)], "n int, t string")
        times = times.selectExpr("n", "CAST(t AS timestamp_ntz) AS t")
        write_csv(times, os.path.join(scratch, "times"))
        got = {r["n"]: r["t"] for r in csv_scan(spark, os.path.join(scratch, "times"), times.schema).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == {1: dt.datetime(2025, 3, 30, 2, 30), 2: dt.datetime(2025, 3, 30, 2, 30, 0, 500_000), 3: None}


def test_average_order_value_is_rounded_once(spark):
    orders = spark.range(20_001).selectExpr("1L AS user_id", "CAST(IF(id = 0, 100, 0) AS decimal(18,2)) AS total_amount", "CAST(NULL AS timestamp_ntz) AS order_date")
    assert Decimal("0.00") in list(customer_summary(orders, dt.date(2025, 1, 1)).first())[3:]


def test_delimiter_is_found_inside_arrays(spark):
    table = spark.createDataFrame([(1, ["a;b"]), (2, ["c"])], "n int, tags array<string>")
    assert {r["column_name"]: r["rows_with_token"] for r in delimiter_in_values({"t": table}).collect()} == {"n": 0, "tags": 1}
