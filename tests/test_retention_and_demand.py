"""Returning customers and shifts in demand, by hand and against exhaustive search."""

import datetime as dt
from itertools import combinations

import numpy as np
import pytest

from tillbook.operators.demand import category_demand_shifts, periods
from tillbook.operators.retention import customer_retention_curve

FACTS = "order_id string, user_id bigint, order_date string, total_amount double"


def orders(spark, rows):
    return spark.createDataFrame(rows, FACTS).selectExpr("order_id", "user_id", "CAST(order_date AS timestamp_ntz) AS order_date", "CAST(total_amount AS decimal(18,2)) AS total_amount")


def test_curve_by_hand(spark):
    days = {1: ["2025-01-01", "2025-01-01", "2025-01-03", "2025-01-04"], 2: ["2025-01-05", "2025-01-08"], 3: ["2025-01-09"], 4: ["2025-01-01 10:00:00", "2025-01-01 12:00:00"], 5: ["2025-01-01", "2025-02-01"], None: ["2025-01-01", "2025-01-02"], 6: [None]}
    rows = [(f"o{u}{i}", u, day, 1.0) for u, own in days.items() for i, day in enumerate(own)]
    # On 2025-01-11: returned after 2 and 3 days; still away after 2, 10 and 10 days.
    got = [tuple(r) for r in customer_retention_curve(orders(spark, rows), "2025-01-11").orderBy("days").collect()]
    assert got == [(2, 5, 1, pytest.approx(4 / 5)), (3, 3, 1, pytest.approx(4 / 5 * 2 / 3))]


def test_periods_equal_exhaustive_search():
    rnd = np.random.default_rng(4)
    for _ in range(60):
        units = rnd.integers(0, 4, rnd.integers(1, 15)).astype(float)
        units = np.where(np.arange(len(units)) > rnd.integers(0, 15), units + rnd.integers(0, 9), units)
        size, found = len(units), []
        price = 1.5 * np.mean(np.diff(units) ** 2) * np.log(size) if size > 1 else 0
        for n in range(size):
            for cuts in combinations(range(1, size), n):
                edges = [0, *cuts, size]
                if n and min(np.diff(edges)) < 3:
                    continue
                cost = sum(((units[a:b] - units[a:b].mean()) ** 2).sum() + price for a, b in zip(edges, edges[1:]))
                found.append((round(cost, 7), n, list(edges[:-1])))
        assert periods(units, 3) == min(found)[2]


def test_shift_is_found_and_busy_days_are_not(spark):
    first, rnd = dt.date(2025, 1, 1), np.random.default_rng(1)
    fo, fi = [], []
    for n in range(120):
        day = str(first + dt.timedelta(days=n))
        fo.append((f"o{n}", 1, day, 1.0))
        fi += [(f"o{n}", 1, int(10 + rnd.integers(0, 3) + 20 * (n >= 60))), (f"o{n}", 2, int(5 + rnd.integers(0, 3) + 40 * (n == 50))), (f"o{n}", 3, 4)]
    products = spark.createDataFrame([(1, "shifts"), (2, "busy day"), (3, "constant"), (4, "unsold")], "product_id bigint, category string")
    items = spark.createDataFrame(fi, "order_id string, product_id bigint, quantity int")
    got = category_demand_shifts(orders(spark, fo + [("o7", 2, None, 1.0)]), items, products).orderBy("category", "start_date").collect()
    assert [(r.category, r.start_date) for r in got] == [("busy day", first), ("constant", first), ("shifts", first), ("shifts", first + dt.timedelta(days=60))]
    assert got[3].change == pytest.approx(got[3].mean_units - got[2].mean_units) and 18 < got[3].change < 22
    assert got[1].mean_units == 4 and got[1].change is None and got[1].end_date == first + dt.timedelta(days=119)
