"""Exact global ranks and tiles against a brute-force sort."""

import random

from pyspark.sql import functions as F

from tillbook.functions.ranking import global_row_number, tile_of_rank


def _expected_tiles(n, k):
    q, m = divmod(n, k)
    out = []
    for t in range(1, k + 1):
        out += [t] * (q + 1 if t <= m else q)
    return out[:n] if n >= k else list(range(1, n + 1))


def test_ranks_match_sorted_order_with_heavy_ties(spark):
    rng = random.Random(7)
    rows = [(i, rng.choice([1, 2, 2, 3, None])) for i in range(1, 1504)]
    df = spark.createDataFrame(rows, "user_id bigint, metric int")
    order = [F.col("metric").asc_nulls_last(), F.col("user_id").asc()]
    ranked = global_row_number(df, order, "rank", total_col="n", num_partitions=6)
    got = {r["user_id"]: (r["rank"], r["n"]) for r in ranked.collect()}
    expected = sorted(rows, key=lambda r: (r[1] is None, r[1] if r[1] is not None else 0, r[0]))
    assert {u: rank for rank, (u, _) in enumerate(expected, start=1)} == {u: v[0] for u, v in got.items()}
    assert {v[1] for v in got.values()} == {len(rows)}


def test_tiles_match_ntile_sizes(spark):
    for n in list(range(1, 23)) + [59, 101]:
        df = spark.range(1, n + 1).withColumn("n", F.lit(n).cast("long"))
        tiles = [r[0] for r in df.select(tile_of_rank(F.col("id"), F.col("n"), 5)).orderBy(F.col("id")).collect()]
        assert sorted(tiles) == _expected_tiles(n, 5), n


def _numpy_like(values, p):
    xs = sorted(values)
    pos = (len(xs) - 1) * p
    lo, hi = int(pos // 1), -int(-pos // 1)
    return xs[lo] if lo == hi else (hi - pos) * xs[lo] + (pos - lo) * xs[hi]


def test_exact_percentiles_match_brute_force(spark):
    from tillbook.functions.quantiles import exact_percentiles

    rng = random.Random(3)
    cases = [
        [rng.choice([1.0, 2.0, 2.0, 5.5, -3.0]) for _ in range(997)],
        [rng.uniform(-100, 100) for _ in range(1000)],
        [42.0],
        [1.0, 2.0, 3.0, 10.0],
    ]
    for values in cases:
        df = spark.createDataFrame([(v,) for v in values] + [(None,)], "v double")
        got = exact_percentiles(df, "v", {"a": 0.0, "b": 0.5, "c": 0.99, "d": 1.0}).first()
        for name, p in (("a", 0.0), ("b", 0.5), ("c", 0.99), ("d", 1.0)):
            assert abs(got[name] - _numpy_like(values, p)) <= 1e-9 * max(1.0, abs(got[name]))
    empty = spark.createDataFrame([(None,)], "v double")
    assert exact_percentiles(empty, "v", {"m": 0.5}).first()["m"] is None
