"""Visits, traffic sources, segments over time and shared accounts, on small made-up rows."""

import datetime as dt
from decimal import Decimal

from tillbook.operators import accounts, model, reporting, visits

ORDERS = "order_id string, user_id bigint, order_date string, status string, seller_id bigint, total_amount double"


def sessions(spark, rows):
    return spark.createDataFrame(rows, "session_id string, user_id bigint, session_start string, traffic_source string").selectExpr(
        "session_id", "user_id", "CAST(session_start AS timestamp_ntz) AS session_start", "traffic_source"
    )


def test_repeated_visits_and_events_count_once(spark):
    visit = ("s1", 1, "2025-01-31 23:59:00", "email")
    events = [("s1", "view_product"), ("s1", "view_product"), ("s1", "purchase"), ("s2", "remove_from_cart"), ("gone", "purchase")]
    got = visits.events_funnel_monthly(sessions(spark, [visit, visit, ("s2", None, "2025-02-01 00:00:00", None)]), spark.createDataFrame(events, "session_id string, event_type string")).collect()
    assert [tuple(r) for r in got] == [(dt.date(2025, 1, 1), 1, 1, 0, 0, 1), (dt.date(2025, 2, 1), 1, 0, 0, 0, 0)]


def test_order_dated_without_a_time_takes_any_visit_of_its_day(spark):
    seen = sessions(spark, [("s1", 1, "2025-01-01 08:00:00", "email"), ("s2", 1, "2025-01-02 20:00:00", "social"), ("s3", 2, "2025-01-05 10:00:00", None)])
    bought = [("o1", 1, "2025-01-02", "x", 1, 10.0), ("o2", 1, "2025-01-02 12:00:00", "x", 1, 5.0), ("o3", 2, "2025-01-05 09:00:00", "x", 1, 2.0), ("o4", 2, "2025-01-06", "x", 1, 3.0)]
    got = {(r.has_visit, r.traffic_source): (r.orders, r.revenue) for r in visits.traffic_source_revenue(spark.createDataFrame(bought, ORDERS), seen).collect()}
    assert got == {(True, "social"): (1, Decimal(10)), (True, "email"): (1, Decimal(5)), (True, None): (1, Decimal(3)), (False, None): (1, Decimal(2))}


def test_month_after_one_without_orders_has_no_revenue_before_it(spark):
    fact = model.fact_orders(spark.createDataFrame([("o1", 1, "2025-01-05", "x", 1, 10.0), ("o2", 1, "2025-03-05", "x", 1, 30.0), ("o3", 2, "2025-02-05", "x", 1, 7.0)], ORDERS))
    segments = spark.createDataFrame([(1, "Loyal"), (2, "Regular")], "user_id bigint, rfm_segment string")
    loyal = {r.month.month: (r.revenue, r.revenue_prev_month) for r in reporting.segment_revenue_trend(fact, segments).collect() if r.rfm_segment == "Loyal"}
    assert loyal == {1: (10, None), 2: (None, 10), 3: (30, None)}


def test_emails_that_differ_in_case_and_blanks_are_one(spark):
    users = spark.createDataFrame([(1, "A@x.pl"), (2, " a@X.pl\t"), (3, "b@x.pl"), (4, ""), (5, " "), (6, None), (7, None)], "user_id bigint, email string")
    fact = model.fact_orders(spark.createDataFrame([("o1", 1, None, "x", 1, 10.0), ("o2", 1, None, "x", 1, 1.0), ("o3", 3, None, "x", 1, 5.0)], ORDERS))
    (row,) = accounts.duplicate_customer_accounts(users, fact).collect()
    assert row.email == "a@x.pl" and row.accounts == 2 and list(row.user_ids) == [1, 2] and row.orders == 2
