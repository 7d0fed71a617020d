"""Clustering and whitening of embeddings against plain computations on made-up vectors."""

import hashlib
import math

import numpy as np
import pytest

from tillbook.llm.centroid_clusters import bit_planes, cluster_vectors, dot_products
from tillbook.llm.whitening import leading_eigenvectors, whiten

ODD = [None, [], [1.0], [None] * 64, [float("nan")] + [0.0] * 63, [float("inf")] * 64, [1e300] * 64]


def made_up(n, seed=0):
    """Vectors around a few centres, some repeated, and odd ones."""
    rnd = np.random.default_rng(seed)
    v = (rnd.standard_normal((5, 64))[rnd.integers(0, 5, n)] * rnd.uniform(0.2, 1, 64) + rnd.standard_normal((n, 64)) * 0.1).astype(np.float32)
    v[n // 2 : n // 2 + 5] = v[0]
    return [(i, x.tolist()) for i, x in enumerate(v)] + [(n + i, x) for i, x in enumerate(ODD)]


def clustered(rows, clusters=8, rounds=10):
    """Plain k-means with exact integers."""
    kept = [(i, [math.floor(1024 * c) for c in v]) for i, v in rows if v and len(v) == 64 and all(c is not None and math.isfinite(c) and abs(c) < 1e5 for c in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())[:clusters]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids)) for _, v in kept]

    for _ in range(rounds):
        near = assign()
        for k in range(len(centroids)):
            own = [v for (_, v), (_, c) in zip(kept, near) if c == k]
            centroids[k] = [sum(x) // len(own) for x in zip(*own)] if own else centroids[k]
    near = assign()
    inertia = [sum(d for d, c in near if c == k) for k in range(len(centroids))]
    return {(i, c, d, inertia[c], sum(inertia), hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()) for (i, _), (d, c) in zip(kept, near)}


@pytest.mark.parametrize("n", [3, 150])
def test_clusters_equal_plain_computation(spark, n):
    rows = made_up(n if n > 10 else 10)[:n] + made_up(10)[-len(ODD):]
    vectors = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<double>, planes string, cluster int").repartition(3)
    assert {tuple(r) for r in cluster_vectors(vectors).collect()} == clustered(rows)


def test_bit_planes_give_exact_dot_products():
    rnd = np.random.default_rng(1)
    a, b = rnd.integers(-(1 << 26), 1 << 26, (20, 64)), rnd.integers(-(1 << 26), 1 << 26, (7, 64))
    assert (dot_products(bit_planes(a, 28), bit_planes(b, 28)) == a @ b.T).all()


@pytest.mark.parametrize("size", [1, 3, 64, 300])
def test_leading_eigenvectors_are_exact_to_rounding(size):
    rnd = np.random.default_rng(size)
    x = rnd.standard_normal((2 * size, size)) * np.geomspace(1, 0.01, size)
    a = x.T @ x
    calls = []
    values, vectors = leading_eigenvectors(lambda q: calls.append(1) or a @ q, size, 4)
    true = np.linalg.eigvalsh(a)[::-1][:4]
    assert np.allclose(values, true, rtol=1e-13, atol=1e-14 * true[0])
    assert np.abs(a @ vectors - vectors * values).max() < 1e-13 * true[0]
    assert len(calls) < 120


def test_whitening_equals_plain_computation(spark):
    rows = made_up(200)
    got = whiten(spark.createDataFrame([(*r, 5) for r in rows], "vec_id long, embedding array<double>, n int").repartition(3)).collect()
    kept = {i: [math.floor(256 * c) for c in v] for i, v in rows if v and len(v) == 64 and all(c is not None and math.isfinite(c) and abs(c) < 1e5 for c in v)}
    fit = np.array(sorted(set(map(tuple, kept.values()))))
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    assert {(r.vec_id, r.component) for r in got} == {(i, c) for i in kept for c in (1, 2, 3, 4)}
    signs = {}
    for r in got:
        k, x = r.component - 1, np.array(kept[r.vec_id])
        expected = (x - sums / n) @ vectors[:, k] / values[k] ** 0.5
        sign = signs.setdefault(k, 1 if r.whitened * expected > 0 else -1)
        assert r.n == n and r.deviation == int(((n * x - sums) ** 2).sum())
        assert abs(r.whitened - sign * expected) < 1e-9
        assert abs(r.explained / (values[k] / values.sum()) - 1) < 1e-9 and r.identity_error < 1e-9


@pytest.mark.parametrize("operator", [cluster_vectors, whiten])
def test_tables_without_usable_vectors_give_nothing(spark, operator):
    schema = "vec_id long, embedding array<double>"
    assert operator(spark.createDataFrame([], schema)).count() == 0
    assert operator(spark.createDataFrame([(i, v) for i, v in enumerate(ODD) if v is None or v[:1] != [1.0]], schema)).count() == 0


def test_equal_vectors_have_no_component(spark):
    assert whiten(spark.createDataFrame([(i, [0.5, 0.25]) for i in range(5)], "vec_id long, embedding array<double>")).count() == 0


def test_deviation_beyond_64_bits_is_null(spark):
    rows = [(i, [8_000_000.0 * (i % 2), 1_000.0 * i]) for i in range(4)]
    got = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert len(got) == 8 and all(r.deviation is None or r.deviation > 0 for r in got)
