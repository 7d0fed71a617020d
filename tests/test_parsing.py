"""The raw date/time parser against a brute-force Python parser."""

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from tillbook.functions.columns import parse_timestamp_text

LAYOUT = re.compile(r"\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?")


def brute_force(text):
    if text is None:
        return None
    s = text.strip(" ")
    if not LAYOUT.fullmatch(s):
        return None
    try:
        if len(s) == 10:
            return dt.datetime.strptime(s, "%Y-%m-%d")
        return dt.datetime.strptime(s.replace("T", " "), "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def _random_text(rng):
    y = rng.choice([1999, 2024, 2025, 2100])
    m = rng.choice([0, 1, 2, 6, 12, 13])
    d = rng.choice([0, 1, 28, 29, 30, 31, 32])
    base = f"{y:04d}-{m:02d}-{d:02d}"
    kind = rng.randrange(8)
    if kind == 0:
        return base
    if kind in (1, 2):
        sep = rng.choice([" ", "T", "t", "_", "  "])
        hh, mm, ss = rng.choice([0, 9, 23, 24]), rng.choice([0, 59, 60]), rng.choice([0, 30, 59, 60])
        return f"{base}{sep}{hh:02d}:{mm:02d}:{ss:02d}"
    if kind == 3:
        return rng.choice(["  ", "", " \t"]) + base + rng.choice(["", " ", "  "])
    if kind == 4:
        return f"{d:02d}/{m:02d}/{y:04d}"
    if kind == 5:
        return rng.choice(["not a date", "", "2024-1-5", "2024-01-05 1:02:03", "20240105", None])
    if kind == 6:
        return base + ".123"
    return base + " 10:00"


def test_parser_matches_brute_force(spark):
    rng = random.Random(17)
    texts = [_random_text(rng) for _ in range(3000)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: r["p"] for r in df.select("i", parse_timestamp_text(F.col("t")).alias("p")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == brute_force(t), (t, got[i], brute_force(t))


def test_money_rounds_half_away_from_zero_on_decimal_text(spark):
    from decimal import ROUND_HALF_UP, Decimal

    from tillbook.functions.columns import money

    rng = random.Random(5)
    values = [round(rng.uniform(-5000, 5000), rng.choice([2, 3])) for _ in range(2000)]
    values += [1.005, 2.675, -1.005, 0.125, 1e-7, float("nan"), float("inf"), 1e20, None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v double")
    got = {r["i"]: r["m"] for r in df.select("i", money("v").alias("m")).collect()}
    for i, v in enumerate(values):
        if v is None or v != v or v in (float("inf"), 1e20):
            want = None
        else:
            want = Decimal(repr(v)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert got[i] == want, (v, got[i], want)


def test_binning_matches_brute_force(spark):
    import math

    from tillbook.functions.binning import equal_width_histogram

    rng = random.Random(23)
    cases = [
        [rng.uniform(-50, 50) for _ in range(500)],
        [float(rng.randrange(0, 7)) for _ in range(300)],
        [3.0] * 10,
        [1.0, 2.0, float("nan"), None, 2.0],
    ]
    for values in cases:
        for bins in (1, 3, 7, 40):
            df = spark.createDataFrame([(v,) for v in values], "v double")
            got = [(r["bin"], r["c"]) for r in equal_width_histogram(df, "v", bins, "c").collect()]
            present = [v for v in values if v is not None and not math.isnan(v)]
            lo, hi = min(present), max(present)
            if lo == hi:
                lo, hi = lo - 0.5, hi + 0.5
            w = (hi - lo) / bins
            want = [0] * bins
            for v in present:
                want[min(int(math.floor((v - lo) / w)), bins - 1)] += 1
            assert got == list(enumerate(want)), (values[:5], bins)
            assert sum(c for _, c in got) == len(present)


def test_density_matches_direct_sum(spark):
    import math
    import statistics

    from tillbook.operators import stats

    rng = random.Random(29)
    values = [round(rng.uniform(0, 300), 2) for _ in range(120)] + [50.0] * 10
    df = spark.createDataFrame([(v,) for v in values] + [(None,), (float("nan"),)], "total_amount double")
    rows = stats.order_value_density(df, points=7, bins=4).collect()
    n, s = len(values), statistics.stdev(values)
    h = s * n ** (-0.2)
    lo, hi = min(values), max(values)
    assert [r["point"] for r in rows] == list(range(7))
    for r in rows:
        x = lo + r["point"] * (hi - lo) / 6
        dens = sum(math.exp(-(((x - v) / h) ** 2) / 2) for v in values) / (n * h * math.sqrt(2 * math.pi))
        assert math.isclose(r["x"], x, rel_tol=1e-12)
        assert math.isclose(r["density"], dens, rel_tol=1e-9)
        assert math.isclose(r["expected_orders"], dens * n * (hi - lo) / 4, rel_tol=1e-9)
    single = spark.createDataFrame([(5.0,)], "total_amount double")
    assert stats.order_value_density(single).count() == 0
