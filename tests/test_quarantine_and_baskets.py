"""Quarantine of raw rows and products bought together, on small hand-made and random tables."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tillbook.operators.baskets import products_bought_together, shared_orders
from tillbook.operators.quarantine import quarantine_raw_rows, raw_row_faults, with_reasons
from tillbook.tables import read_table

ORDERS = "order_id string, user_id bigint, order_date string, status string, seller_id bigint, total_amount double"
NAN = float("nan")


def test_reasons_of_order_rows(spark):
    sound = ("o1", 1, "2025-01-01", "completed", 1, 5.0)
    rows = [sound, sound, ("o2", None, None, None, 1, NAN), ("o2", None, None, None, 1, NAN), ("o3", 1, "2025-02-30", "x", 1, -1.0),
            ("o4", 1, "2025-01-01", "x", 1, 0.0), ("o4", 1, "2025-01-01", "y", 1, 0.0), ("o5", 1, "2025-01-01 10:00:00", "x", 1, 3.0)]
    table = spark.createDataFrame(rows, ORDERS)
    got = Counter((r.order_id, tuple(r.reasons)) for r in with_reasons(table, "order_id", raw_row_faults("shop_orders", table)).collect())
    assert got == Counter({
        ("o1", ()): 1, ("o1", ("copy",)): 1, ("o2", ("order_date", "total_amount")): 1, ("o2", ("order_date", "total_amount", "copy")): 1,
        ("o3", ("order_date", "total_amount")): 1, ("o4", ("conflict",)): 2, ("o5", ()): 1,
    })


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_accepted_and_quarantined_rows_are_the_table(spark, data_root, scratch, folder):
    tables = {n: read_table(spark, f"{data_root}/{folder}", n) for n in ("shop_orders", "order_items", "products")}
    database = f"quarantine_{folder.replace('.', '_')}"
    quarantine_raw_rows(spark, tables, database, scratch)
    for (name, table), key in zip(tables.items(), ("order_id", "order_item_id", "product_id")):
        accepted, aside = spark.table(f"{database}.{name}"), spark.table(f"{database}.{name}_quarantine")
        assert accepted.columns == table.columns
        both = accepted.unionByName(aside.drop("reasons"))
        assert both.exceptAll(table).count() == table.exceptAll(both).count() == 0
        assert accepted.count() == accepted.select(key).distinct().count()


def test_table_without_faults_leaves_an_empty_quarantine(spark, scratch):
    table = spark.createDataFrame([("o1", 1, "2025-01-01", "x", 1, 5.0)], ORDERS)
    assert quarantine_raw_rows(spark, {"shop_orders": table}, "quarantine_clean", scratch).count() == 0
    assert spark.table("quarantine_clean.shop_orders").count() == 1


@pytest.mark.parametrize("block", [2, 7, 500])
def test_pairs_of_large_orders_are_counted_once(spark, block):
    rnd = random.Random(block)
    baskets = {f"o{i}": rnd.sample(range(60), rnd.choice([1, 2, 3, 10, 40])) for i in range(60)}
    rows = spark.createDataFrame([(o, p) for o, own in baskets.items() for p in own], "order_id string, product_id bigint")
    expected = Counter(pair for own in baskets.values() for pair in combinations(sorted(own), 2))
    assert {(r.a, r.b): r.shared_orders for r in shared_orders(rows, block).collect()} == expected


def test_lift_is_the_same_from_either_side(spark, data_root):
    items, products = (read_table(spark, f"{data_root}/sf0.01", n) for n in ("order_items", "products"))
    found = {(r.product_id, r.other_product_id): (r.shared_orders, r.lift) for r in products_bought_together(items, products, n=10_000, min_shared=2).collect()}
    assert found and all(found[b, a] == v for (a, b), v in found.items())


def test_no_orders_give_no_partners(spark, data_root):
    items, products = (read_table(spark, f"{data_root}/odd", n) for n in ("order_items", "products"))
    assert products_bought_together(items.limit(0), products).count() == 0
