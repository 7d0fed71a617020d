"""Visits and clicks that arrive in several batches, late and repeated, with restarts; small made-up rows."""

from datetime import datetime

from tillbook.streaming import clicks
from tillbook.streaming.sources import parquet_stream

VISITS = "session_id string, user_id bigint, device_type string, traffic_source string"
EVENTS = "event_id string, session_id string, event_type string, event_timestamp timestamp_ntz, product_id bigint"


def at(minute):
    return datetime(2025, 1, 1, 10, minute)


def land(spark, folder, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def streams(spark, scratch):
    schemas = [(name, spark.createDataFrame([], schema).schema) for name, schema in (("visits", VISITS), ("events", EVENTS))]
    return [parquet_stream(spark, f"{scratch}/{name}", schema, max_files_per_trigger=1) for name, schema in schemas]


def test_clicks_meet_their_visit_whichever_comes_first(spark, scratch):
    def arrive(visits, events):
        land(spark, f"{scratch}/visits", visits, VISITS)
        land(spark, f"{scratch}/events", events, EVENTS)
        clicks.start_events_with_visits(*streams(spark, scratch), f"{scratch}/out", f"{scratch}/progress").awaitTermination()
        joined = [(r.event_id, r.user_id) for r in clicks.events_with_visits(spark, f"{scratch}/out").collect()]
        return sorted(joined), sorted(r.event_id for r in clicks.events_without_visit(spark, f"{scratch}/out").collect())

    first = ("e1", "s1", "search", at(1), None)
    assert arrive([("s1", 1, "mobile", None)] * 2, [first, first, ("e2", "s2", "purchase", at(2), 5)]) == ([("e1", 1)], ["e2"])
    assert arrive([("s3", 3, None, "email")], [first, ("e3", "s1", "search", at(9), -1), ("e4", "gone", "search", at(3), 1)]) == ([("e1", 1), ("e3", 1)], ["e2", "e4"])
    # The visit of e2 comes two runs after it.
    everything = ([("e1", 1), ("e2", 2), ("e3", 1)], ["e4"])
    assert arrive([("s2", 2, "mobile", None)], [("e2", "s2", "purchase", at(2), 5)]) == everything
    for _ in range(4):
        assert arrive([("s1", 1, "mobile", None)], [first]) == everything


def test_visits_and_clicks_are_kept_in_tables_and_not_in_the_memory_of_tasks(spark, scratch):
    land(spark, f"{scratch}/visits", [("s1", 1, "mobile", None)], VISITS)
    land(spark, f"{scratch}/events", [("e1", "s1", "search", at(1), None), ("e2", None, "search", at(1), None)], EVENTS)
    query = clicks.start_events_with_visits(*streams(spark, scratch), f"{scratch}/out", f"{scratch}/progress")
    query.awaitTermination()
    assert [p.stateOperators for p in query.recentProgress] == [[]] * len(query.recentProgress)
    assert [r.event_id for r in clicks.events_with_visits(spark, f"{scratch}/out").collect()] == ["e1"]
    assert [r.event_id for r in clicks.events_without_visit(spark, f"{scratch}/out").collect()] == ["e2"]


def test_late_events_correct_the_list_of_carts(spark, scratch):
    def arrive(visits, events, now=None):
        land(spark, f"{scratch}/visits", visits, VISITS)
        land(spark, f"{scratch}/events", events, EVENTS)
        clicks.start_carts(*streams(spark, scratch), f"{scratch}/out", f"{scratch}/progress").awaitTermination()
        return listed(now)

    def listed(now=None):
        return {r.session_id: (r.user_id, r.product_ids, r.last_added_at) for r in clicks.abandoned_carts(spark.read.parquet(f"{scratch}/out"), now).collect()}

    added = [("e1", "s1", "add_to_cart", at(1), 7), ("e2", "s1", "add_to_cart", at(2), 5), ("e3", "s1", "search", at(9), None), ("e4", "s2", "add_to_cart", at(3), -1)]
    assert arrive([("s9", 9, None, None)], added * 2, at(38)) == {}
    assert listed(at(39)) == {"s1": (None, [5, 7], at(2))}
    removed = [("e5", "s1", "remove_from_cart", at(2), 5), ("e6", "s3", "add_to_cart", at(4), 1)]
    assert arrive([("s1", 1, None, None)], removed) == {"s1": (1, [7], at(1)), "s3": (None, [1], at(4))}
    assert arrive([("s1", 1, None, None)], [("e7", "s1", "purchase", at(0), None)]) == {"s3": (None, [1], at(4))}
