"""Sources, sinks and the versioned warehouse: round trips and failure handling."""

import glob

import pytest
from pyspark.sql import functions as F

from tillbook.operators import marts, model
from tillbook.plans import jobs, warehouse
from tillbook.sources import csv

SELLERS = "seller_id bigint, seller_name string, location string, rating double, city string, join_date string"
# Made-up sellers with awkward text for the CSV round trip.
ODD_SELLERS = [
    (1, "Łódź; Trade, \"Best\"", None, 4.5, "Żarabo Wielki", "2024-02-21"),
    (2, "trailing blanks   ", "", None, "Ćma", None),
    (3, "multi\nline", "x", float("nan"), "Ę", "2024-13-01"),
]


def test_csv_round_trip_with_byte_order_mark(spark, scratch):
    df = spark.createDataFrame(ODD_SELLERS, SELLERS)
    csv.write_csv(df, f"{scratch}/sellers", bom=True)
    part = sorted(glob.glob(f"{scratch}/sellers/part-*.csv"))[0]
    assert open(part, "rb").read(3) == b"\xef\xbb\xbf"
    back = csv.csv_scan(spark, f"{scratch}/sellers", df.schema)
    assert back.columns == df.columns
    expected = df
    got = {tuple("nan" if isinstance(v, float) and v != v else v for v in r) for r in back.collect()}
    want = {tuple("nan" if isinstance(v, float) and v != v else v for v in r) for r in expected.collect()}
    assert got == want


def test_warehouse_build_keeps_and_refresh_switches(spark, scratch, data_root):
    clean = {n: df for n, df in jobs.read_raw_tables(spark, f"{data_root}/sf0.001").items()}
    db = "wh_test"
    first = {r["mart"]: r for r in warehouse.build_analytics(spark, clean, db, reset=True, location=f"{scratch}/wh", as_of="2025-08-08").collect()}
    assert first["topline_monthly"]["action"] == "created"
    assert first["order_facts"]["action"] == "rejected"  # some raw order ids repeat
    again = {r["mart"]: r["action"] for r in warehouse.build_analytics(spark, clean, db, as_of="2025-08-08").collect()}
    assert again["topline_monthly"] == "kept"

    # A reader resolved before the refresh keeps reading the old version.
    before = spark.table(f"{db}.topline_monthly")
    old_rows = sorted(before.collect(), key=str)
    stale = dict(clean)
    stale["shop_orders"] = clean["shop_orders"].where(~F.col("order_id").endswith("0"))
    refreshed = {r["mart"]: r for r in warehouse.refresh_marts(spark, stale, db, as_of="2025-08-08").collect()}
    assert refreshed["dim_date"]["outcome"] == "switched"
    assert sorted(before.collect(), key=str) == old_rows
    fo = model.fact_orders(stale["shop_orders"])
    fi = model.fact_items(stale["order_items"], stale["products"])
    now = spark.table(f"{db}.topline_monthly")
    assert sorted(now.collect(), key=str) == sorted(marts.topline_monthly(fo, fi).collect(), key=str)


@pytest.mark.parametrize("n", [5])
def test_preview_is_ordered(spark, data_root, n):
    rows = jobs.table_preview_job(spark, f"{data_root}/odd").collect()
    assert len(rows) == n
    keys = [r["order_id"] for r in rows]
    assert keys == sorted(keys, key=lambda k: (k is not None, k))


def test_refresh_stopped_part_way_leaves_whole_marts_and_reruns_cleanly(spark, scratch, data_root, monkeypatch):
    clean = dict(jobs.read_raw_tables(spark, f"{data_root}/sf0.001"))
    db = "refresh_stop_test"
    warehouse.build_analytics(spark, clean, db, reset=True, location=f"{scratch}/wh", as_of="2025-08-08")
    old = {m: sorted(spark.table(f"{db}.{m}").collect(), key=str) for m in ("topline_monthly", "seller_units")}

    newer = dict(clean)
    newer["shop_orders"] = clean["shop_orders"].where(~F.col("order_id").endswith("3"))
    real = warehouse.mart_queries

    def failing(c, as_of=None, lines=None):
        # Stands in for a job that dies while computing the fourth mart.
        q = real(c, as_of, lines)
        q["seller_units"] = q["seller_units"].withColumn("units_sold", F.assert_true(F.lit(False)).cast("bigint"))
        return q

    monkeypatch.setattr(warehouse, "mart_queries", failing)
    with pytest.raises(Exception):
        warehouse.refresh_marts(spark, newer, db, as_of="2025-08-08")
    # Marts before the failure switched wholly; the failing one still serves its old version.
    assert sorted(spark.table(f"{db}.seller_units").collect(), key=str) == old["seller_units"]
    fo = model.fact_orders(newer["shop_orders"])
    fi = model.fact_items(newer["order_items"], newer["products"])
    assert sorted(spark.table(f"{db}.topline_monthly").collect(), key=str) == sorted(
        marts.topline_monthly(fo, fi).collect(), key=str
    )

    monkeypatch.setattr(warehouse, "mart_queries", real)
    manifest = {r["mart"]: r["outcome"] for r in warehouse.refresh_marts(spark, newer, db, as_of="2025-08-08").collect()}
    assert manifest["seller_units"] == "switched"
    assert sorted(spark.table(f"{db}.seller_units").collect(), key=str) == sorted(
        marts.seller_units(fo, fi, newer["products"], newer["sellers"]).collect(), key=str
    )


def test_bucketed_build_gives_the_same_marts(spark, scratch, data_root):
    clean = dict(jobs.read_raw_tables(spark, f"{data_root}/odd"))
    plain = {r["mart"]: (r["rows"], r["action"]) for r in warehouse.build_analytics(
        spark, clean, "plain_build_test", reset=True, location=f"{scratch}/p", as_of="2025-08-08").collect()}
    laid = {r["mart"]: (r["rows"], r["action"]) for r in warehouse.build_analytics(
        spark, clean, "bucketed_build_test", reset=True, location=f"{scratch}/b", as_of="2025-08-08",
        layout_buckets=4).collect()}
    assert plain == laid
    for mart, (_, action) in plain.items():
        if action == "created":
            a = spark.table(f"plain_build_test.{mart}")
            b = spark.table(f"bucketed_build_test.{mart}")
            assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, mart
