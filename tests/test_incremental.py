"""Refreshing the marts load by load: late and repeated orders, a stop part way, and loads that are run again."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tillbook.operators.cleaning import clean_table
from tillbook.plans import incremental, warehouse

ORDERS = "order_id string, user_id bigint, order_date string, status string, seller_id bigint, total_amount double"
ITEMS = "order_item_id bigint, order_id string, product_id bigint, quantity bigint, line_total double"
LOADS = [
    ([("o1", 1, "2025-02-03", "x", 1, 10.0), ("o2", 2, "2025-03-01", "x", 1, 20.0), ("o3", None, None, "x", 1, 5.0)], [(1, "o1", 1, 2, 1.0), (2, "o2", 2, 1, 1.0), (3, "late", 1, 4, 1.0)]),
    # A late first order moves customer 1 to an earlier cohort; order o2 comes again; a line's order arrives at last.
    ([("o4", 1, "2025-01-05", "x", 1, 7.0), ("o2", 2, "2025-03-01", "y", 1, 20.0), ("late", 3, "2025-04-01", "x", 1, 1.0)], [(4, "o1", 2, 5, 1.0), (5, None, 3, 1, 1.0)]),
    ([("o5", None, "bad", "x", 1, None)], []),
]


@pytest.fixture
def tables(spark):
    products = spark.createDataFrame([(p, p % 2 + 1, f"P{p}", "c", 2.5) for p in (1, 2, 3)], "product_id bigint, seller_id bigint, product_name string, category string, price double")
    sellers = spark.createDataFrame([(1, "A", None), (2, "B", "x")], "seller_id bigint, seller_name string, location string")
    loads = [(clean_table("shop_orders", spark.createDataFrame(o, ORDERS)), clean_table("order_items", spark.createDataFrame(i, ITEMS))) for o, i in LOADS]
    return products, sellers, loads


def full(spark, tables, upto):
    products, sellers, loads = tables
    orders, items = loads[0]
    for more_orders, more_items in loads[1:upto]:
        orders, items = orders.unionByName(more_orders), items.unionByName(more_items)
    clean = {"shop_orders": orders, "order_items": items, "products": products, "sellers": sellers}
    return {m: Counter(q.collect()) for m, q in warehouse.mart_queries(clean, "2025-08-08").items()}


def stored(spark, database):
    return {m: Counter(spark.table(f"{database}.{m}").collect()) for m in warehouse.MART_NAMES}


def start(spark, tables, database, scratch):
    products, sellers, loads = tables
    clean = {"shop_orders": loads[0][0], "order_items": loads[0][1], "products": products, "sellers": sellers}
    incremental.first_load(spark, clean, database, "2025-08-08", location=scratch)
    assert stored(spark, database) == full(spark, tables, 1)


def test_each_load_gives_the_marts_of_a_full_build(spark, tables, scratch):
    products, sellers, loads = tables
    start(spark, tables, "loads_in_turn", scratch)
    for number, (orders, items) in enumerate(loads[1:], start=2):
        before, want = stored(spark, "loads_in_turn"), full(spark, tables, number)
        report = incremental.refresh_with_load(spark, "loads_in_turn", str(number), orders, items, products, sellers).collect()
        assert stored(spark, "loads_in_turn") == want
        for r in report:
            assert (r.rows, r.added, r.removed) == tuple(sum(c.values()) for c in (want[r.mart], want[r.mart] - before[r.mart], before[r.mart] - want[r.mart])), r.mart
    with pytest.raises(ValueError):
        incremental.refresh_with_load(spark, "loads_in_turn", "2", *loads[1], products, sellers)


def test_stopped_refresh_is_finished_without_counting_twice(spark, tables, scratch):
    products, sellers, loads = tables
    start(spark, tables, "loads_stopped", scratch)
    before, switched = stored(spark, "loads_stopped"), []

    def stops(spark, database, mart, path):
        if len(switched) == 5:
            raise RuntimeError("stopped for the test")
        switched.append(mart)
        warehouse.publish(spark, database, mart, path)

    with pytest.raises(RuntimeError):
        incremental.refresh_with_load(spark, "loads_stopped", "second", *loads[1], products, sellers, publish_mart=stops)
    half, want = stored(spark, "loads_stopped"), full(spark, tables, 2)
    assert all(half[m] == (want if m in switched else before)[m] for m in warehouse.MART_NAMES)
    reports = [Counter(incremental.refresh_with_load(spark, "loads_stopped", "second", *loads[1], products, sellers).collect()) for _ in range(2)]
    assert stored(spark, "loads_stopped") == want and reports[0] == reports[1]


def test_first_load_is_worked_out_once(spark, tables, scratch):
    products, sellers, loads = tables
    worked_out = spark.sparkContext.accumulator(0)

    def seen(order_id):
        worked_out.add(1)
        return order_id

    orders, items = loads[0]
    clean = {"shop_orders": orders.withColumn("order_id", F.udf(seen, "string")("order_id")), "order_items": items, "products": products, "sellers": sellers}
    incremental.first_load(spark, clean, "loads_once", "2025-08-08", location=scratch)
    assert worked_out.value == len(LOADS[0][0])
