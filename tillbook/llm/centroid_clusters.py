"""Clustering of embeddings around centroids, with exact distances counted on bit planes.

Components become integers, and bit i of all 64 components of a vector is packed into one 64-bit word,
its plane i. The dot product of two vectors is then a weighted sum of set bits that their planes have in
common, so distances are exact integers, whatever the order in which tasks work.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.session import ensure_checkpoint_dir

#: Components of a vector: as many as a word has bits.
WIDTH = 64
#: Integer components lie below this size, so that a squared distance fits 64 bits.
LARGEST = 1 << 27
#: Vectors that are compared in one go.
ROWS = 1 << 13

Batches = Iterator[pa.RecordBatch]


def _weights(bits: int) -> list[int]:
    """What a set bit of each plane counts, in two's complement."""
    return [1 << i for i in range(bits - 1)] + [-(1 << (bits - 1))]


def bit_planes(values: np.ndarray, bits: int) -> np.ndarray:
    """(rows, bits) words from (rows, 64) integers: bit j of word i is bit i of component j."""
    planes = [np.packbits((values >> i & 1).astype(np.uint8), axis=1, bitorder="little").view("<u8")[:, 0] for i in range(bits)]
    return np.stack(planes, axis=1)


def dot_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact dot products of every vector of ``a`` with every one of ``b``, from their planes."""
    weights = _weights(a.shape[1])
    total = np.zeros((len(a), len(b)), np.int64)
    for i, up in enumerate(weights):
        for j, down in enumerate(weights):
            total += np.bitwise_count(a[:, i, None] & b[None, :, j]) * np.int64(up * down)
    return total


def component_sums(planes: np.ndarray, cluster: np.ndarray, clusters: int) -> np.ndarray:
    """(clusters, 64) sums of the vectors of each cluster, from the number of bits set in each plane."""
    member = (cluster == np.arange(clusters)[:, None]).astype(np.float64)
    sums = np.zeros((clusters, WIDTH), np.int64)
    for i, weight in enumerate(_weights(planes.shape[1])):
        ones = np.unpackbits(np.ascontiguousarray(planes[:, i]).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        sums += (member @ ones).astype(np.int64) * weight
    return sums


def _packed(batches: Batches, bits: int) -> Batches:
    for batch in batches:
        planes = bit_planes(batch.column(1).flatten().to_numpy().reshape(-1, WIDTH), bits)
        yield pa.record_batch([batch.column(0), pa.array([p.tobytes() for p in planes], pa.binary())], ["vec_id", "planes"])


def _assigned(batches: Batches, centroids: np.ndarray) -> Iterator[tuple]:
    """(ids, planes, cluster, distance) of a block of vectors at a time; of equally near centroids the first counts."""
    norms = np.diagonal(dot_products(centroids, centroids))
    for batch in batches:
        for at in range(0, len(batch), ROWS):
            own = batch.slice(at, ROWS)
            planes = np.frombuffer(b"".join(own.column(1).to_pylist()), np.uint64).reshape(len(own), -1)
            lengths = sum(np.bitwise_count(planes[:, i] & planes[:, j]) * np.int64(u * v) for i, u in enumerate(_weights(planes.shape[1])) for j, v in enumerate(_weights(planes.shape[1])))
            distances = lengths[:, None] + norms - 2 * dot_products(planes, centroids)
            cluster = distances.argmin(axis=1)
            yield own.column(0), planes, cluster, distances[np.arange(len(own)), cluster]


def _totals(batches: Batches, centroids: np.ndarray) -> Batches:
    """(cluster, item, total) of a task: sums of the components, then the number of vectors and the sum of their distances."""
    k = len(centroids)
    totals = np.zeros((k, WIDTH + 2), np.int64)
    for _, planes, cluster, distance in _assigned(batches, centroids):
        totals[:, :WIDTH] += component_sums(planes, cluster, k)
        totals[:, WIDTH] += np.bincount(cluster, minlength=k)
        np.add.at(totals[:, WIDTH + 1], cluster, distance)
    item = np.tile(np.arange(WIDTH + 2), k)
    yield pa.record_batch([pa.array(np.repeat(np.arange(k), WIDTH + 2)), pa.array(item), pa.array(totals.ravel())], ["cluster", "item", "total"])


def _labelled(batches: Batches, centroids: np.ndarray) -> Batches:
    for ids, _, cluster, distance in _assigned(batches, centroids):
        yield pa.record_batch([ids, pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())], ["vec_id", "cluster", "distance"])


def _summed(packed: DataFrame, centroids: np.ndarray) -> list[list[int]]:
    """For each cluster the totals of all tasks, as exact Python integers."""
    parts = packed.mapInArrow(partial(_totals, centroids=centroids), "cluster long, item long, total long")
    sums = [[0] * (WIDTH + 2) for _ in centroids]
    for row in parts.groupBy("cluster", "item").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():
        sums[row["cluster"]][row["item"]] = int(row["total"])
    return sums


def cluster_vectors(
    vectors: DataFrame, clusters: int = 8, rounds: int = 10, scale: int = 1024, seed: int = 3, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256) per vector with 64 finite components.

    A component x counts as the integer floor(scale * x). The first centroids are the vectors whose ids
    have the smallest SHA-256 of ``<seed>:<id>``. Each round assigns every vector to the nearest centroid by
    squared distance (ties: the smaller number) and moves each centroid with vectors to their mean, rounded
    down; then vectors are assigned once more. ``distance`` is squared, ``cluster_inertia`` and ``inertia``
    sum it over the cluster and over all vectors, and ``centroid_sha256`` names the cluster's last centroid
    by its components, joined by commas.

    Vectors that are null, of another length or hold a null or non-finite component are left out, and so are
    those with a scaled component of 2 ** 27 or more, whose distances would not fit 64 bits. With fewer
    vectors than ``clusters`` each is a centroid. Repeated rows count each time; a null id is kept, and such
    a vector becomes a first centroid only if there are too few others. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("v"))
    sound = f"size(v) = {WIDTH} AND forall(v, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) * {scale} < {LARGEST - 1}D)"
    whole = rows.where(sound).select("vec_id", F.expr(f"transform(v, x -> CAST(floor({scale}D * x) AS BIGINT))").alias("x"))
    largest = whole.agg(F.max(F.expr("array_max(transform(x, c -> greatest(c, -1 - c)))"))).first()[0]
    columns = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if largest is None:
        return spark.createDataFrame([], columns)
    bits = int(largest).bit_length() + 1
    packed = whole.mapInArrow(partial(_packed, bits=bits), "vec_id long, planes binary").checkpoint()
    first = whole.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256).asc_nulls_last(), "x").limit(clusters)
    centroids = [row["x"] for row in first.collect()]
    for _ in range(rounds):
        sums = _summed(packed, bit_planes(np.array(centroids, np.int64), bits))
        centroids = [[s // own[WIDTH] for s in own[:WIDTH]] if own[WIDTH] else old for own, old in zip(sums, centroids, strict=True)]
    planes = bit_planes(np.array(centroids, np.int64), bits)
    inertia = [own[WIDTH + 1] for own in _summed(packed, planes)]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    named = spark.createDataFrame(
        [(i, inertia[i], sum(inertia), digests[i]) for i in range(len(centroids))], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    )
    labelled = packed.mapInArrow(partial(_labelled, centroids=planes), "vec_id long, cluster int, distance long")
    return labelled.join(F.broadcast(named), "cluster").select([c.split()[0] for c in columns.split(", ")])
