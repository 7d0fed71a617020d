"""Near-duplicate embeddings through a pivot-permutation index.

Equal vectors are merged first. Reference points are drawn from the vectors, and every vector is described
by its nearest points in the order of nearness. It enters inverted lists, one for each two of these points
of which one is among its first two. Vectors that share a list thus have two near points in common and rank
them high; their cosine is then computed, and pairs at or above the threshold link. A pair that meets in
several lists counts in the first of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from tillbook.llm.components import connected_components
from tillbook.session import ensure_checkpoint_dir

#: Reference points at least and at most; between, twice the square root of the number of vectors.
POINTS = (32, 4_096)
#: Nearest points that describe a vector, and how many of them lead its lists.
NEAREST, LEADING = 6, 2
#: Cosine from which a candidate reference point repeats an earlier one.
SAME_POINT = 0.7
#: Vectors of one list that are compared in one go; longer lists are compared block by block.
BLOCK = 1_000
#: Long lists up to which their table is sent to every task (two numbers each); a larger one is joined by a shuffle.
SENT_LISTS = 100_000
#: The list of vectors that have fewer than two reference points.
ONLY_LIST = 0xFFFFFFFF

Batches = Iterator[pa.RecordBatch]


def _units(vectors: np.ndarray) -> np.ndarray:
    """Rows at length 1 in double precision; the largest number is divided out first, as its square may be out of range."""
    v = vectors.astype(np.float64)
    v /= np.abs(v).max(axis=1, keepdims=True)
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def reference_points(vectors: DataFrame, count: int) -> list[np.ndarray]:
    """For each vector length up to ``count`` unit vectors that are not alike, from a bounded sample of four times as many."""
    found: dict[int, list[np.ndarray]] = {}
    for row in vectors.orderBy(F.xxhash64("vec_id"), "vec_id").select("v").limit(4 * count).collect():
        v = _units(np.array([row["v"]]))[0]
        own = found.setdefault(len(v), [])
        if len(own) < count and (not own or (np.array(own) @ v).max() < SAME_POINT):
            own.append(v)
    return [np.array(x) for x in found.values()]


def _list_keys(near: np.ndarray) -> np.ndarray:
    """The lists of each vector, from its nearest points in order."""
    pairs = [(i, j) for i, j in combinations(range(near.shape[1]), 2) if i < LEADING]
    if not pairs:
        return np.full((len(near), 1), ONLY_LIST, np.int64)
    near = near.astype(np.int64)
    return np.stack([np.minimum(near[:, i], near[:, j]) << 16 | np.maximum(near[:, i], near[:, j]) for i, j in pairs], axis=1)


def _described(batches: Batches, points, with_vectors: bool) -> Batches:
    """A row for each list that a vector enters: the list alone, or (list, vec_id, copies, near, v) with v as stored."""
    by_length = {p.shape[1]: p for p in points.value}
    for whole in batches:
        for start in range(0, len(whole), 512):
            batch = whole.slice(start, 512)
            lengths = pc.list_value_length(batch.column("v")).to_numpy()
            for length in np.unique(lengths).tolist():
                rows = batch.filter(pa.array(lengths == length))
                v = rows.column("v").flatten().to_numpy().reshape(len(rows), length)
                own = by_length.get(length, np.empty((0, length)))
                near = np.argsort(-(_units(v) @ own.T), axis=1, kind="stable")[:, :NEAREST].astype(np.int16)
                keys = _list_keys(near)
                out = [pa.array((keys | length << 32).ravel())]
                if with_vectors:
                    each = np.repeat(np.arange(len(rows)), keys.shape[1])
                    out += [rows.column(name).take(pa.array(each)) for name in ("vec_id", "copies")]
                    out += [pa.array([row.tobytes() for row in part], pa.binary()).take(pa.array(each)) for part in (near, v)]
                yield pa.record_batch(out, ["list", "vec_id", "copies", "near", "v"][: len(out)])


def _first_here(keys_a: np.ndarray, keys_b: np.ndarray, key: int) -> np.ndarray:
    """Whether ``key`` is the smallest list that two vectors share."""
    return ~((keys_a[:, :, None] == keys_b[:, None, :]) & (keys_a < key)[:, :, None]).any(axis=(1, 2))


def _linked(batches: Batches, cosine: float, dtype: str) -> Batches:
    """(vec_id, other, links): links that a vector has in a list, copies counted, and the smallest vector it hangs together with there.

    The rows come ordered by list, and within it by block: ``block`` pairs of a long list hold the rows of two blocks.
    """
    for key, ids, copies, keys, v, side in _lists(batches, dtype):
        links, label = np.zeros(len(ids), np.int64), np.arange(len(ids))
        edges = []
        for a in range(0, len(ids), BLOCK):
            for b in range(a, len(ids), BLOCK):
                i, j = np.nonzero(v[a : a + BLOCK] @ v[b : b + BLOCK].T >= cosine)
                i, j = i + a, j + b
                keep = (i < j) & ((side[i] != side[j]) | (side[i] == 2))
                i, j = i[keep], j[keep]
                keep = _first_here(keys[i], keys[j], key) & (ids[i] != ids[j])
                for x, y in ((i[keep], j[keep]), (j[keep], i[keep])):
                    links += np.bincount(x, weights=copies[y], minlength=len(ids)).astype(np.int64)
                edges.append((i, j))
        i, j = (np.concatenate(x) for x in zip(*edges, strict=True))
        if not len(i):
            continue
        while True:
            lowest = label.copy()
            np.minimum.at(lowest, i, label[j])
            np.minimum.at(lowest, j, label[i])
            lowest = lowest[lowest]
            if (lowest == label).all():
                break
            label = lowest
        keep = (links > 0) | (label != np.arange(len(ids)))
        yield pa.record_batch([pa.array(ids[keep]), pa.array(ids[label][keep]), pa.array(links[keep])], ["vec_id", "other", "links"])


def _lists(batches: Batches, dtype: str) -> Iterator[tuple]:
    """One list, or pair of blocks of a long one, at a time; those with one vector are passed over."""
    held = None
    for batch in _with_end(batches):
        table = held if batch is None else pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
        if table is None or not len(table):
            continue
        table = table.combine_chunks()
        key, part = table.column(0).to_numpy(), table.column(1).to_numpy()
        cuts = np.flatnonzero((key[1:] != key[:-1]) | (part[1:] != part[:-1])) + 1
        bounds = [0, *cuts.tolist(), *([len(table)] if batch is None else [])]
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            if b - a > 1:
                own = table.slice(a, b - a)
                near, v = (np.frombuffer(b"".join(own.column(c).to_pylist()), t).reshape(b - a, -1) for c, t in (("near", np.int16), ("v", dtype)))
                yield int(key[a]) & 0xFFFFFFFF, own.column("vec_id").to_numpy(), own.column("copies").to_numpy(), _list_keys(near), _units(v), own.column("side").to_numpy()
        held = table.slice(bounds[-1])


def _with_end(batches: Batches) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def link_embeddings(vectors: DataFrame, cosine: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(vec_id, n_links, component_id, kept) per row of ``vectors``.

    ``n_links`` counts the other vectors with a cosine of at least ``cosine`` in double precision that
    the index finds, component_id is the smallest id reachable over links, and kept marks the vector
    that stands for its component. Vectors that are null, empty, zero or hold a null or a non-finite
    number link with nothing, nor do vectors of different lengths. Rows without an id are left out. If an
    id has several vectors, each of its rows gets the links of all and the smallest of their components.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    field = vectors.schema[vector_col].dataType
    single = isinstance(field, ArrayType) and isinstance(field.elementType, FloatType)
    v = F.col(vector_col) if single else F.col(vector_col).cast("array<double>")
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), v.alias("v")).where("vec_id IS NOT NULL")
    sound = "size(v) > 0 AND forall(v, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity')) AND exists(v, x -> x <> 0)"
    # Two hashes with different seeds stand for a vector when equal ones are merged.
    usable = rows.where(sound).withColumn("h1", F.xxhash64("v")).withColumn("h2", F.xxhash64(F.lit(1), "v"))
    members = usable.select("h1", "h2", "vec_id").distinct().checkpoint()
    merged = members.groupBy("h1", "h2").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    different = usable.join(merged, ["h1", "h2", "vec_id"]).dropDuplicates(["h1", "h2", "vec_id"]).select("vec_id", "copies", "v").checkpoint()

    count = int(min(POINTS[1], max(POINTS[0], 2 * different.count() ** 0.5)))
    points = spark.sparkContext.broadcast(reference_points(different, count))
    sizes = different.select("v").mapInArrow(partial(_described, points=points, with_vectors=False), "list long").groupBy("list").agg(F.count("*").alias("n"))
    long = sizes.where(F.col("n") > 2 * BLOCK).select("list", F.ceil(F.col("n") / (2 * BLOCK)).cast("int").alias("blocks")).checkpoint()
    listed = different.mapInArrow(partial(_described, points=points, with_vectors=True), "list long, vec_id long, copies long, near binary, v binary")
    # A long list is dealt into blocks, and every two blocks meet in one task: side 2 is a block by itself.
    dealt = listed.join(F.broadcast(long) if long.count() <= SENT_LISTS else long, "list", "left").fillna(1, ["blocks"])
    dealt = dealt.withColumn("mine", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
    meets = F.expr("transform(sequence(0, blocks - 1), o -> struct(least(o, mine) * blocks + greatest(o, mine) AS part, CASE WHEN o = mine THEN 2 WHEN mine < o THEN 0 ELSE 1 END AS side))")
    dealt = dealt.withColumn("meet", F.explode(meets)).selectExpr("list", "CAST(meet.part AS BIGINT) AS part", "CAST(meet.side AS BIGINT) AS side", "vec_id", "copies", "near", "v")
    dealt = dealt.repartition("list", "part").sortWithinPartitions("list", "part", "vec_id")
    found = dealt.mapInArrow(partial(_linked, cosine=cosine, dtype="float32" if single else "float64"), "vec_id long, other long, links long").checkpoint()

    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("vec_id", "other")).withColumnRenamed("node", "vec_id")
    named = merged.join(links, "vec_id", "left").join(groups, "vec_id", "left")
    named = named.select("h1", "h2", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"), F.coalesce("component", "vec_id").alias("component"))
    own = members.join(named, ["h1", "h2"]).groupBy("vec_id").agg(F.sum("links").alias("links"), F.min("component").alias("component"))
    result = rows.select("vec_id").join(own, "vec_id", "left")
    result = result.select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    return result.withColumn("kept", F.expr("vec_id = component_id"))
