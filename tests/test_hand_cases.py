"""Small hand-computed cases, including the odd rows each rule exists for."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tillbook.operators import cleaning, marts, model, quality, reporting, rfm, stats

ORDERS = "order_id string, user_id bigint, order_date string, status string, seller_id bigint, total_amount double"
ITEMS = "order_item_id bigint, order_id string, product_id bigint, quantity bigint, line_total double"
PRODUCTS = (
    "product_id bigint, seller_id bigint, product_name string, category string, price double, "
    "stock_quantity bigint, stock bigint"
)


def _facts(spark, orders, items, products):
    o = spark.createDataFrame(orders, ORDERS)
    i = spark.createDataFrame(items, ITEMS)
    p = spark.createDataFrame(products, PRODUCTS)
    return model.fact_orders(o), model.fact_items(i, p), o, i, p


def test_revenue_is_not_multiplied_by_lines(spark):
    fo, fi, *_ = _facts(
        spark,
        [("o1", 1, "2024-03-05 10:00:00", "completed", 1, 100.0)],
        [(1, "o1", 10, 2, 20.0), (2, "o1", 11, 3, 30.0)],
        [(10, 1, "A", "X", 10.0, None, 1), (11, 1, "B", "X", 10.0, None, 1)],
    )
    top = marts.topline_monthly(fo, fi).collect()
    assert len(top) == 1 and top[0]["revenue"] == Decimal("100.00") and top[0]["units_sold"] == 5
    facts = marts.order_facts(fo, fi).collect()
    assert facts[0]["items_count"] == 5 and facts[0]["dow"] == 2 and facts[0]["hour"] == 10


def test_missing_amount_counts_as_order_in_topline_but_not_in_aov_chart(spark):
    rows = [
        ("o1", 1, "2024-03-05", "completed", 1, 100.0),
        ("o2", 2, "2024-03-06", "completed", 1, None),
    ]
    fo, fi, o, *_ = _facts(spark, rows, [], [(10, 1, "A", "X", 10.0, None, 1)])
    assert marts.topline_monthly(fo, fi).first()["aov"] == Decimal("50.000000")
    assert stats.monthly_revenue_aov(o, "2024-12-01").first()["aov"] == 100.0


def test_null_time_rows_form_one_month_with_their_units(spark):
    fo, fi, *_ = _facts(
        spark,
        [("o1", 1, "not a date", "completed", 1, 10.0), ("o2", 1, None, "completed", 1, 5.0)],
        [(1, "o1", 10, 4, 1.0)],
        [(10, 1, "A", "X", 1.0, None, 1)],
    )
    top = marts.topline_monthly(fo, fi).collect()
    assert [(r["month"], r["orders"], r["units_sold"]) for r in top] == [(None, 2, 4)]


def test_cohorts(spark):
    fo, *_ = _facts(
        spark,
        [
            ("o1", 1, "2024-01-03", "c", 1, 1.0),
            ("o2", 1, "2024-01-20", "c", 1, 1.0),
            ("o3", 1, "2024-03-01", "c", 1, 1.0),
            ("o4", 2, "2024-03-02", "c", 1, 1.0),
            ("o5", None, "2024-02-02", "c", 1, 1.0),
        ],
        [],
        [],
    )
    got = {(r[0], r[1], r[2]) for r in marts.cohorts_monthly(fo).collect()}
    jan, mar = dt.date(2024, 1, 1), dt.date(2024, 3, 1)
    assert got == {(jan, jan, 1), (jan, mar, 1), (mar, mar, 1)}


def test_calendar(spark):
    fo, *_ = _facts(
        spark, [("o1", 1, "2024-02-28", "c", 1, 1.0), ("o2", 1, "2024-03-03 23:59:59", "c", 1, 1.0)], [], []
    )
    days = marts.dim_date(fo).orderBy("dt").collect()
    assert len(days) == 5
    last = days[-1]
    assert last["dow_num"] == 0 and last["is_weekend"] and last["dow_name_full"] == "Sunday   "
    assert days[1]["dt"] == dt.date(2024, 2, 29) and days[1]["month_end"] == dt.date(2024, 2, 29)
    assert last["quarter_end"] == dt.date(2024, 3, 31) and last["year_quarter"] == "2024-Q1"


def test_equal_metrics_split_into_tiles_by_user(spark):
    summary = spark.createDataFrame(
        [(u, 3, Decimal("10.00"), 5) for u in range(1, 8)],
        "user_id bigint, orders_count bigint, total_spend decimal(18,2), recency_days int",
    )
    got = [r["r_score"] for r in rfm.rfm_scores(summary).orderBy("user_id").collect()]
    assert got == [1, 1, 2, 2, 3, 4, 5]


def test_segment_labels_are_inverted(spark):
    # Five customers from best (most recent, most orders, most spend) to worst.
    summary = spark.createDataFrame(
        [(u, 10 - u, Decimal(1000 - 100 * u), u) for u in range(1, 6)],
        "user_id bigint, orders_count bigint, total_spend decimal(18,2), recency_days int",
    )
    seg = rfm.rfm_segments(rfm.rfm_scores(summary)).orderBy("user_id").collect()
    assert [r["rfm_segment"] for r in seg] == [
        "At Risk", "At Risk", "Potential Loyalist", "Champions", "Champions",
    ]


def test_fewer_customers_than_tiles(spark):
    summary = spark.createDataFrame(
        [(None, 1, Decimal("1.00"), None), (4, 2, Decimal("5.00"), 3)],
        "user_id bigint, orders_count bigint, total_spend decimal(18,2), recency_days int",
    )
    rows = {r["user_id"]: r for r in rfm.rfm_scores(summary).collect()}
    assert rows[4]["r_score"] == 1 and rows[None]["r_score"] == 2
    assert rows[4]["f_score"] == 1 and rows[4]["m_score"] == 1


def test_anomaly_threshold_is_inclusive(spark):
    fo, fi, *_ = _facts(
        spark,
        [
            ("a", 1, "2024-01-01", "c", 1, 149.99),
            ("b", 1, "2024-01-01", "c", 1, 150.0),
            ("c", 1, "2024-01-01", "c", 1, 50.0),
            ("z", 1, "2024-01-01", "c", 1, 0.0),
        ],
        [(1, "a", 10, 1, 0.0), (2, "b", 10, 1, 0.0), (3, "c", 10, 1, 0.0), (4, "z", 11, 1, 0.0)],
        [(10, 1, "P", "X", 100.0, None, 1), (11, 1, "Q", "X", 60.0, None, 1)],
    )
    rows = {r["order_id"]: r for r in marts.order_anomalies(fo, fi, 50).collect()}
    assert set(rows) == {"b", "c", "z"}
    assert rows["z"]["diff_pct"] is None and rows["z"]["diff"] == Decimal("-60.00")
    assert rows["c"]["diff_pct"] == Decimal("-100.00")


def test_revenue_consistency_tolerance(spark):
    orders = spark.createDataFrame([("o", 1, "2024-01-01", "c", 1, 100.0)], ORDERS)
    verdicts = []
    for total in (105.0, 105.01, 0.0):
        items = spark.createDataFrame([(1, "o", 1, 1, total)], ITEMS)
        verdicts.append(quality.revenue_consistency(orders, items).first()["consistent"])
    assert verdicts == [True, False, True]


def test_date_parsing_rules(spark):
    df = spark.createDataFrame(
        [("2024-02-03",), ("2024-02-30",), (" 2024-02-03T04:05:06 ",), ("31/12/2024",), ("",), (None,)],
        "join_date string",
    )
    coerced = [r[0] for r in cleaning.coerce_datetime_columns(df).collect()]
    assert coerced == [dt.datetime(2024, 2, 3), None, dt.datetime(2024, 2, 3, 4, 5, 6), None, None, None]
    kept = cleaning.convert_datetime_if_valid(df)
    assert dict(kept.dtypes)["join_date"] == "string"
    valid = cleaning.convert_datetime_if_valid(df.where("join_date IN ('2024-02-03', '') OR join_date IS NULL"))
    assert dict(valid.dtypes)["join_date"] == "timestamp_ntz"
    assert cleaning.coerce_datetime_columns(cleaning.coerce_datetime_columns(df)).collect() == cleaning.coerce_datetime_columns(df).collect()


def test_fill_rules_are_idempotent(spark):
    events = spark.createDataFrame(
        [("e1", "s", "search", dt.datetime(2024, 1, 1), None, -1), ("e2", "s", "view_product", dt.datetime(2024, 1, 1), 3, None)],
        "event_id string, session_id string, event_type string, event_timestamp timestamp_ntz, product_id bigint, seller_id bigint",
    )
    once = cleaning.fill_event_keys(events)
    assert [(r["product_id"], r["seller_id"]) for r in once.collect()] == [(-1, -1), (3, -1)]
    assert cleaning.fill_event_keys(once).collect() == once.collect()
    sellers = spark.createDataFrame([(1, "a;b", None), (2, "c", "")], "seller_id bigint, seller_name string, location string")
    assert [r["location"] for r in cleaning.fill_seller_location(sellers).collect()] == ["unknown", ""]
    junk = sellers.withColumn("a;b", F.lit(None).cast("string"))
    assert cleaning.drop_malformed_columns(junk).columns == ["seller_id", "seller_name", "location"]


def test_histogram_edges(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,), (None,), (float("nan"),)], "total_amount double")
    rows = stats.order_value_histogram(df, bins=2).collect()
    assert [r["orders"] for r in rows] == [1, 2]
    const = spark.createDataFrame([(7.0,), (7.0,)], "total_amount double")
    rows = stats.order_value_histogram(const, bins=2).collect()
    assert [(r["lower"], r["upper"], r["orders"]) for r in rows] == [(6.5, 7.0, 0), (7.0, 7.5, 2)]
    empty = spark.createDataFrame([(None,)], "total_amount double")
    assert stats.order_value_histogram(empty, bins=3).count() == 0


def test_top_by_name_merges_names_but_top_by_id_does_not(spark):
    items = spark.createDataFrame([(1, "o", 1, 3, 1.0), (2, "o", 2, 3, 1.0), (3, "o", 3, 5, 1.0)], ITEMS)
    products = spark.createDataFrame(
        [(1, 1, "A", "X", 1.0, None, 1), (2, 1, "A", "X", 1.0, None, 1), (3, 1, "B", "X", 1.0, None, 1)], PRODUCTS
    )
    by_name = stats.top_products_by_name(items, products, 1).collect()
    assert [(r["product_name"], r["total_quantity"]) for r in by_name] == [("A", 6)]
    by_id = stats.top_products_by_id(items, products, 1).collect()
    assert [(r["product_name"], r["total_quantity"]) for r in by_id] == [("B", 5)]


def test_order_value_stats_interpolates(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (float("nan"),)], "total_amount double")
    r = stats.order_value_stats(df).first()
    assert (r["mean"], r["median"], r["p99"]) == (4.0, 2.5, 9.79)


def test_previous_month_is_never_bridged(spark):
    fo, fi, *_ = _facts(
        spark,
        [("o1", 1, "2024-01-10", "c", 1, 10.0), ("o2", 1, "2024-03-10", "c", 1, 30.0)],
        [],
        [],
    )
    of = marts.order_facts(fo, fi)
    rows = {r["month"]: r for r in reporting.revenue_prev_month(of).collect()}
    assert rows[dt.date(2024, 2, 1)]["revenue"] is None
    assert rows[dt.date(2024, 3, 1)]["revenue_prev_month"] is None
    assert rows[dt.date(2024, 3, 1)]["mom_change"] is None


def test_selected_product_title(spark):
    products = spark.createDataFrame(
        [(1, 1, "A", "X", 1.0, None, 1), (2, 1, "A", "X", 1.0, None, 1), (3, 1, "B", "Y", 1.0, None, 1)], PRODUCTS
    )
    v = model.v_products(products)
    assert reporting.selected_product(v, F.col("category") == "X").first()["title"] == "Product details: A"
    assert reporting.selected_product(v).first()["selected_name"] is None
    assert reporting.selected_product(v).first()["title"] == "Select a product on the Products page"


def test_grain_violation_blocks_publishing(spark):
    mart = spark.createDataFrame([("a",), ("a",), (None,), (None,), ("b",)], "order_id string")
    rows = quality.grain_violations(mart, ["order_id"]).collect()
    assert [(r["order_id"], r["cnt"]) for r in rows] == [("a", 2)]
    try:
        quality.enforce_mart_grain(mart, ["order_id"])
        raised = False
    except quality.GrainViolation:
        raised = True
    assert raised


def test_best_is_high_mirrors_scores(spark):
    summary = spark.createDataFrame(
        [(u, 10 - u, Decimal(1000 - 100 * u), u) for u in range(1, 6)],
        "user_id bigint, orders_count bigint, total_spend decimal(18,2), recency_days int",
    )
    seg = rfm.rfm_segments(rfm.rfm_scores(summary, best_is_high=True)).orderBy("user_id").collect()
    assert [r["r_score"] for r in seg] == [5, 4, 3, 2, 1]
    assert seg[0]["rfm_segment"] == "Champions" and seg[-1]["rfm_segment"] == "At Risk"


def test_explicit_date_columns(spark):
    df = spark.createDataFrame([("2024-01-02 03:04:05", "2024-01-02")], "session_start string, order_date string")
    out = cleaning.coerce_datetime_columns(df, columns=["session_start"])
    assert dict(out.dtypes) == {"session_start": "timestamp_ntz", "order_date": "string"}


def test_previous_month_filter_applies_after_the_shift(spark):
    fo, fi, *_ = _facts(
        spark,
        [("o1", 1, "2024-12-10", "c", 1, 10.0), ("o2", 1, "2025-01-10", "c", 1, 30.0)],
        [],
        [],
    )
    rows = reporting.revenue_prev_month(fo, F.col("month") >= F.lit("2025-01-01").cast("date")).collect()
    assert [(r["month"], r["revenue_prev_month"], r["mom_change"]) for r in rows] == [
        (dt.date(2025, 1, 1), Decimal("10.00"), Decimal("20.00"))
    ]


def test_delimiter_counts_on_text_and_numbers(spark):
    from tillbook.operators import audit

    df = spark.createDataFrame([(11, "a;b", 1.5), (2, "c", None), (21, None, 10.0)], "id bigint, name string, v double")
    semi = {r["column_name"]: r["rows_with_token"] for r in audit.delimiter_in_values({"t": df}).collect()}
    assert semi == {"id": 0, "name": 1, "v": 0}
    ones = {r["column_name"]: r["rows_with_token"] for r in audit.delimiter_in_values({"t": df}, token="1").collect()}
    assert ones == {"id": 2, "name": 0, "v": 2}


def test_referential_integrity_counts_orphans_not_missing_keys(spark):
    from tillbook.operators import audit

    events = spark.createDataFrame(
        [("e1", "s1", 1), ("e2", "s9", -1), ("e3", "s1", None), ("e4", "s1", 99), ("e4", "s1", 99)],
        "event_id string, session_id string, product_id bigint",
    )
    sessions = spark.createDataFrame([("s1",), ("s1",), (None,)], "session_id string")
    products = spark.createDataFrame([(1,), (2,)], "product_id bigint")
    links = (("web_events", "session_id", "web_sessions", "session_id"), ("web_events", "product_id", "products", "product_id"))
    rows = {
        r["child_column"]: (r["keyed_rows"], r["orphan_rows"])
        for r in audit.referential_integrity(
            {"web_events": events, "web_sessions": sessions, "products": products}, links
        ).collect()
    }
    assert rows == {"session_id": (5, 1), "product_id": (3, 2)}


def test_overview_kpis_under_a_date_range(spark):
    fo, fi, *_ = _facts(
        spark,
        [
            ("o1", 1, "2024-01-10", "c", 1, 10.0),
            ("o2", 1, "2024-02-10", "c", 1, 20.0),
            ("o3", 2, "2024-02-11", "c", 1, 30.0),
            ("o4", None, "not a date", "c", 1, 40.0),
        ],
        [(1, "o2", 10, 2, 1.0), (2, "o3", 10, 1, 1.0), (3, "o4", 10, 5, 1.0)],
        [(10, 1, "A", "X", 1.0, None, 1)],
    )
    feb = reporting.order_date_range("2024-02-01", "2024-02-29")
    k = reporting.overview_kpis(fo, fi, feb).first()
    assert (k["revenue"], k["orders"], k["customers"], k["units_sold"]) == (Decimal("50.00"), 2, 2, 3)
    assert k["aov"] == Decimal("25.000000")
    everything = reporting.overview_kpis(fo, fi).first()
    assert (everything["orders"], everything["units_sold"], everything["customers"]) == (4, 8, 2)
    none = reporting.overview_kpis(fo, fi, reporting.order_date_range("2030-01-01", None)).first()
    assert none["orders"] == 0 and none["aov"] is None and none["units_sold"] == 0


def test_top_n_over_other_marts(spark):
    mart = spark.createDataFrame(
        [(1, "S1", Decimal("5.00")), (2, "S2", Decimal("9.00")), (3, "S3", Decimal("9.00"))],
        "seller_id bigint, seller_name string, est_revenue decimal(18,2)",
    )
    rows = reporting.top_n(mart, "est_revenue", 2, "seller_id").collect()
    assert [(r["rank"], r["seller_id"]) for r in rows] == [(1, 2), (2, 3)]
    filtered = reporting.top_n(mart, "est_revenue", 5, "seller_id", where=F.col("seller_id") != 2).collect()
    assert [(r["rank"], r["seller_id"]) for r in filtered] == [(1, 3), (2, 1)]


def test_customer_summary_null_groups_and_dates(spark):
    fo, *_ = _facts(
        spark,
        [
            ("o1", None, "2025-08-01", "c", 1, 10.0),
            ("o2", None, "bad", "c", 1, 5.0),
            ("o3", 3, None, "c", 1, None),
            ("o4", 4, "2025-08-07 23:00:00", "c", 1, 1.0),
            ("o4", 4, "2025-08-07 23:00:00", "c", 1, 1.0),
        ],
        [],
        [],
    )
    rows = {r["user_id"]: r for r in marts.customer_summary(fo, "2025-08-08").collect()}
    assert rows[None]["orders_count"] == 2 and rows[None]["total_spend"] == Decimal("15.00")
    assert rows[None]["recency_days"] == 7 and rows[None]["avg_order_value"] == Decimal("7.50")
    assert rows[3]["last_order_date"] is None and rows[3]["recency_days"] is None
    assert rows[3]["total_spend"] == Decimal("0.00")
    assert rows[4]["orders_count"] == 2 and rows[4]["recency_days"] == 1
    activity = reporting.segment_activity(rfm.rfm_segments(rfm.rfm_scores(marts.customer_summary(fo, "2025-08-08"))))
    assert sum(r["customers"] for r in activity.collect()) == 3


def test_customers_who_share_an_order_id_count_once_per_seller(spark):
    """Order ids, customers and products are made up for the test."""
    day = dt.datetime(2024, 5, 1)
    fo = spark.createDataFrame(
        [("a", 1, day), ("a", 2, day), ("a", 2, day), ("a", None, day), ("b", 2, day), ("c", None, day), (None, 9, day)],
        "order_id string, user_id bigint, order_date timestamp_ntz",
    )
    fi = spark.createDataFrame(
        [("a", 1, 1), ("a", 2, 2), ("b", 1, 5), ("c", 3, 7), ("none", 1, 9), (None, 1, 9)], "order_id string, product_id bigint, quantity int"
    )
    products = spark.createDataFrame(
        [(1, "P", "C", 1.0, 10), (2, "Q", "C", 1.0, 10), (3, "R", "C", 1.0, 11)], "product_id bigint, product_name string, category string, price double, seller_id bigint"
    )
    sellers = spark.createDataFrame([(10, "S", None), (11, "T", None)], "seller_id bigint, seller_name string, location string")
    got = {r["seller_id"]: (r["units_sold"], r["orders"], r["customers"]) for r in marts.seller_units(fo, fi, products, sellers).collect()}
    assert got == {10: (4 * 3 + 5, 2, 2), 11: (7, 1, 0)}
