"""Hot keys: one order id, one customer and one product holding a third of the rows.

The tables are made up for the test. Results must stay whole and exact while
Spark's adaptive execution splits the skewed partitions.
"""

import random

import duckdb
import pandas as pd
import pytest

from tests.compare import duckdb_over, rows_equal
from tillbook.plans import jobs
from tillbook.plans.oracle import reference_sql

QUERIES = [
    "topline_monthly", "order_facts", "product_units", "seller_units", "customer_summary",
    "cohorts_monthly", "order_anomalies", "rfm_scores", "check_product_units", "overview_kpis",
    "product_est_revenue", "enforce_mart_grain", "top_products_by_name",
]


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory):
    rng = random.Random(11)
    d = tmp_path_factory.mktemp("skewed")
    n = 3000
    orders = []
    for i in range(n):
        if i < n // 3:
            orders.append(("ord_hot", 7, f"2024-{1 + i % 12:02d}-15 10:00:00", "completed", 1, 100.0 + i))
        else:
            user = None if i % 10 == 0 else i % 50
            date = "not a date" if i % 97 == 0 else f"2024-{1 + i % 12:02d}-{1 + i % 28:02d}"
            orders.append((f"ord_{i}", user, date, "completed", 1, float(i % 400)))
    items = []
    for j in range(n):
        if j < n // 3:
            items.append((j, "ord_hot", 1, 1 + j % 3, 10.0))
        else:
            items.append((j, f"ord_{rng.randrange(n // 3, n)}", 1 if j % 3 == 0 else rng.randrange(2, 21), rng.randrange(1, 4), 5.0))
    products = [(p, 1 + p % 4, f"P{p % 7}", "Phones", 10.0 + p, None, 5) for p in range(1, 21)]
    sellers = [(s, f"S{s}", None, 4.0, "Ćma", "2024-01-01") for s in range(1, 5)]
    frames = {
        "shop_orders": pd.DataFrame(orders, columns=["order_id", "user_id", "order_date", "status", "seller_id", "total_amount"]),
        "order_items": pd.DataFrame(items, columns=["order_item_id", "order_id", "product_id", "quantity", "line_total"]),
        "products": pd.DataFrame(products, columns=["product_id", "seller_id", "product_name", "category", "price", "stock_quantity", "stock"]),
        "sellers": pd.DataFrame(sellers, columns=["seller_id", "seller_name", "location", "rating", "city", "join_date"]),
    }
    frames["shop_orders"]["user_id"] = frames["shop_orders"]["user_id"].astype("Int64")
    frames["products"]["stock_quantity"] = frames["products"]["stock_quantity"].astype("Int64")
    frames["sellers"]["location"] = frames["sellers"]["location"].astype("string")
    for name, frame in frames.items():
        frame.to_parquet(d / f"{name}.parquet", index=False)
    # The other raw tables are not read by these queries; empty copies keep the views complete.
    for name, cols in {
        "users": "user_id BIGINT, first_name VARCHAR, last_name VARCHAR, email VARCHAR, city VARCHAR, registration_date VARCHAR, is_active BOOLEAN",
        "web_sessions": "session_id VARCHAR, user_id BIGINT",
        "web_events": "event_id VARCHAR, session_id VARCHAR",
    }.items():
        duckdb.sql(f"COPY (SELECT * FROM (SELECT {', '.join('NULL::' + c.split()[1] + ' AS ' + c.split()[0] for c in cols.split(', '))}) WHERE false) TO '{d / (name + '.parquet')}' (FORMAT parquet)")
    return str(d)


@pytest.fixture
def skew_splitting(spark):
    keys = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    old = {k: spark.conf.get(k, None) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.mark.parametrize("name", QUERIES)
def test_hot_keys_give_whole_exact_results(spark, skewed_dir, skew_splitting, name):
    got = getattr(jobs, f"{name}_job")(spark, skewed_dir).collect()
    want = duckdb_over(skewed_dir).execute(reference_sql()[name]).fetchall()
    ok, msg = rows_equal(got, want)
    assert ok, f"{name}: {msg}"
