"""Revenue divided among products and credited to traffic sources, against plain versions on small made-up rows."""

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from tests.test_visits_and_accounts import ORDERS, sessions
from tillbook.operators import allocation, attribution

ITEMS = "order_item_id bigint, order_id string, product_id bigint, quantity bigint"


@pytest.mark.parametrize("block", [1, 100])
def test_missing_cents_go_to_the_lines_that_lost_most(spark, block):
    products = spark.createDataFrame([(i, f"p{i}", "c", 1.0 * i, 70 + i) for i in (1, 2, 3)], "product_id bigint, product_name string, category string, price double, seller_id bigint")
    lines = [(11, "o1", 1, 1), (12, "o1", 1, 1), (13, "o1", 2, 1), (13, "o1", 2, 1), (21, "o2", 3, 0), (22, "o2", 9, 5), (31, "o4", 3, 1), (41, None, 1, 1)]
    # 0.05 over 1:1:2 is 1.25, 1.25 and 2.5 cents: the cent left over goes to the third line.
    orders = [("o1", 1, None, "x", 1, 0.05), ("o1", 1, None, "x", 1, 0.05), ("o1", 1, None, "x", 1, -0.01), ("o2", 1, None, "x", 1, 7.0), ("o3", 1, None, "x", 1, None), ("o4", 1, None, "x", 1, 0.0)]
    got = allocation.allocated_product_revenue(spark.createDataFrame(orders, ORDERS), spark.createDataFrame(lines, ITEMS), products, block).collect()
    assert {tuple(r) for r in got} == {(1, 71, 1, Decimal("0.04")), (2, 72, 1, Decimal("0.05")), (3, 73, 1, Decimal(0)), (None, None, 2, Decimal(7))}


def plain_attribution(orders, visits):
    """Lists every path, and lets the chain run until nearly nothing is left on the way."""
    paths, revenue = [], Counter()
    by_user = defaultdict(list)
    for session, user, start, source in sorted(set(visits), key=lambda v: (v[2], v[0])):
        if user is not None:
            by_user[user].append((start, source))
    last = defaultdict(str)
    for _, user, date, *_, amount in orders:
        until = date and (date if len(date) > 10 else f"{date} 23:59:59")
        path = [s for start, s in by_user[user] if date and start <= until]
        revenue[bool(path)] += amount
        if path:
            paths.append(["start", *((s,) for s in path), "order"])
            last[user] = max(last[user], until)
    for user, seen in by_user.items():
        rest = [(s,) for start, s in seen if start > last[user]]
        if rest:
            paths.append(["start", *rest, "none"])
    steps = defaultdict(Counter)
    for path in paths:
        for a, b in zip(path, path[1:]):
            steps[a][b] += 1

    def chance(removed=None):
        now, reached = {"start": 1.0}, 0.0
        for _ in range(3000):
            then = defaultdict(float)
            for a, p in now.items():
                for b, times in steps[a].items():
                    then[b] += p * times / steps[a].total()
            reached += then.pop("order", 0.0)
            now = {s: p for s, p in then.items() if s not in ("none", removed)}
        return reached

    effects = {s[0]: 1 - chance(s) / chance() for s in steps if s != "start"}
    return {(True, s): (e, revenue[True] * e / sum(effects.values())) for s, e in effects.items()} | {(False, None): (None, revenue[False])}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_attribution_equals_listed_paths(spark, seed):
    rnd = random.Random(seed)

    def moment():
        return str(dt.datetime(2025, 1, 1) + dt.timedelta(hours=rnd.randrange(24 * 6)))

    visits = [(f"s{i}", rnd.choice([None, *range(12)]), moment(), rnd.choice(["email", "social", "direct", None])) for i in range(70)]
    orders = [(f"o{i}", rnd.choice([None, *range(14)]), rnd.choice([moment(), moment()[:10], None]), "x", 1, float(rnd.randrange(100))) for i in range(40)]
    got = attribution.traffic_source_attribution(spark.createDataFrame(orders, ORDERS), sessions(spark, visits + visits[:9])).collect()
    want = plain_attribution(orders, visits)
    assert {(r.has_visit, r.traffic_source) for r in got} == set(want) and len(got) == len(want)
    for r in got:
        effect, revenue = want[r.has_visit, r.traffic_source]
        assert r.effect == pytest.approx(effect, abs=1e-9) and r.revenue == pytest.approx(revenue, abs=1e-6)


def test_attribution_without_visits_or_orders(spark):
    none, one = sessions(spark, [("s1", 1, "2025-01-01 00:00:00", "email")]).limit(0), spark.createDataFrame([("o1", 1, "2025-01-05", "x", 1, 10.0)], ORDERS)
    assert [tuple(r) for r in attribution.traffic_source_attribution(one, none).collect()] == [(False, None, None, 10.0)]
    assert attribution.traffic_source_attribution(one.limit(0), none).count() == 0
    seen = sessions(spark, [("s1", 1, "2025-01-01 00:00:00", "email")])
    assert [tuple(r) for r in attribution.traffic_source_attribution(one.limit(0), seen).collect()] == [(True, "email", 0.0, 0.0)]
