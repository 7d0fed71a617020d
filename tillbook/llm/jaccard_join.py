"""Exact Jaccard similarity join of texts in the metric space of their shingle sets.

Under the Jaccard distance most texts are as far as can be from any pivot, so pivots drawn from
the whole corpus separate nothing. Two sets within the radius must however share one of their
rarest shingles. Every rare shingle therefore opens a region, each region gets the most central
member as its pivot, and the distances to the pivot decide by the triangle inequality which
members can still be near each other:

- *inside*, within the radius of the pivot: linked with it, and so with each other;
- *boundary*, within twice the radius: may be near members of either side and joins both;
- *outside*, beyond: cannot be near any inside member.

Inside with boundary and boundary with outside form two smaller regions that are joined in the
same way with pivots of their own, until a region is small enough to compare its members. Each
member carries the pivot it is linked with (``linked_to``, null before there is one), and only
members linked with the same one are spared the comparison. A cheap
bound on the distance, from counts of shingles in fixed cells, spares most exact comparisons.
No pair above the threshold is lost at any step.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.components import connected_components
from tillbook.llm.shingles import shingle_sets
from tillbook.session import ensure_checkpoint_dir, new_work_dir

#: Cells whose shingle counts bound the distance of two sets from below.
CELLS = 256
#: Shingles that stand at the end of every set's order because many texts have them. The list only
#: steers the order, so its length never changes a result.
FREQUENT = 1 << 19
#: Occurrences in one task from which a shingle may enter that list.
LEAST_TIMES = 4
#: Members up to which a region is joined without another pivot.
REGION_SIZE = 2_000
#: A prime number of bits in the filter that selects texts by id.
FILTER_BITS = 8_388_593
#: Texts whose shingles a task holds at a time.
PORTION = 1_000

Batches = Iterator[pa.RecordBatch]


def _portions(batches: Batches) -> Batches:
    """The same rows in batches of PORTION at most, so that a task holds few texts' shingles at a time."""
    for batch in batches:
        for at in range(0, len(batch), PORTION):
            yield batch.slice(at, PORTION)


def _frequent_shingles(batches: Batches, words: int) -> Batches:
    """(shingle, times) of what occurs in many of the task's texts."""
    held, size = [], 0

    def counted() -> pa.RecordBatch:
        shingles, times = np.unique(np.concatenate(held or [np.empty(0, np.uint64)]), return_counts=True)
        often = times >= LEAST_TIMES
        return pa.record_batch([pa.array(shingles[often].view(np.int64)), pa.array(times[often])], ["shingle", "times"])

    for batch in batches:
        for own in shingle_sets(batch.column(0), words):
            held.append(own)
            size += len(own)
            if size > 4_000_000:
                yield counted()
                held, size = [], 0
    yield counted()


def _cells(own: np.ndarray) -> bytes:
    return np.minimum(np.bincount((own & np.uint64(CELLS - 1)).astype(np.int64), minlength=CELLS), 255).astype(np.uint8).tobytes()


def _described(batches: Batches, words: int, frequent) -> Batches:
    """Per text: size, digest, cell counts and number of rare shingles."""
    known, _ = frequent.value
    for batch in _portions(batches):
        out: list[list] = [[], [], [], []]
        for own in shingle_sets(batch.column(1), words):
            rare = len(own) - int(_places(own, known)[1].sum())
            for column, value in zip(out, (len(own), hashlib.blake2b(own.tobytes(), digest_size=16).digest(), _cells(own), rare), strict=True):
                column.append(value)
        kinds = (pa.int64(), pa.binary(), pa.binary(), pa.int64())
        arrays = [batch.column(0), *(pa.array(x, kind) for x, kind in zip(out, kinds, strict=True))]
        yield pa.record_batch(arrays, ["doc_id", "n_shingles", "digest", "cells", "rare"])


def _places(own: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each shingle stands in the list of frequent ones, and whether it is in it."""
    at = np.minimum(np.searchsorted(known, own), max(0, len(known) - 1))
    return at, known[at] == own if len(known) else np.zeros(len(own), bool)


def _rarest(batches: Batches, words: int, percent: int, frequent) -> Batches:
    """(node, rarest): so many of a text's rarest shingles that every similar text has one of its own among them.

    48 bits of each hash name a region; where two shingles agree in them, their regions are one.
    """
    known, times = frequent.value
    for batch in _portions(batches):
        found = []
        for own in shingle_sets(batch.column(1), words):
            at, common = _places(own, known)
            length = len(own) + (percent * len(own) // -100) + 1 if len(own) else 0
            first = own[~common][:length]
            if len(first) < length:
                rest = own[common]
                first = np.concatenate((first, rest[np.lexsort((rest, times[at[common]]))][: length - len(first)]))
            found.append((first >> np.uint64(16)).view(np.int64))
        yield pa.record_batch([batch.column(0), pa.array(found, pa.list_(pa.int64()))], ["node", "rarest"])


def _sets(batches: Batches, words: int, wanted, whole: bool) -> Batches:
    """(node, shingles) of the texts whose id passes the filter, as half of each hash or as ``whole`` ones."""
    bits = wanted.value
    kind, step = (np.int64, 1) if whole else (np.int32, 2)
    for batch in _portions(batches):
        slot = np.mod(batch.column(0).to_numpy(zero_copy_only=False), FILTER_BITS)
        kept = batch.filter(pa.array((bits[slot >> 6] >> (slot & 63)) & 1 == 1))
        found = [own.view(kind)[::step].copy() for own in shingle_sets(kept.column(1), words)]
        yield pa.record_batch([kept.column(0), pa.array(found, pa.list_(pa.from_numpy_dtype(kind)))], ["node", "shingles"])


def _may_reach(size_a, size_b, cells_a, cells_b, percent: int) -> np.ndarray:
    """False where the cell counts prove that the similarity stays below ``percent``."""
    apart = np.abs(cells_a.astype(np.int16) - cells_b).sum(axis=1, dtype=np.int64)
    both = size_a + size_b
    return (100 * (both - apart) >= percent * (both + apart)) & (100 * np.minimum(size_a, size_b) >= percent * np.maximum(size_a, size_b))


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, CELLS)


def _possible(batches: Batches, percent: int) -> Batches:
    """(a, b) of the pairs that the cell counts don't rule out."""
    for batch in batches:
        a, b, size_a, size_b = (batch.column(i).to_numpy() for i in range(4))
        keep = _may_reach(size_a, size_b, _matrix(batch.column(4)), _matrix(batch.column(5)), percent)
        yield pa.record_batch([pa.array(a[keep]), pa.array(b[keep])], ["a", "b"])


def _compared(batches: Batches, percent: int) -> Batches:
    """(a, b) of possible links between members of one region; the rows come ordered by region.

    Every row meets the rows after it at distance 1, 2, 3 and so on while these are of its region,
    for all regions at once, so memory holds one batch and its longest region.
    """
    held = None

    def pairs(table: pa.Table) -> Iterator[pa.RecordBatch]:
        region, node, linked_to, size = (table.column(i).to_numpy() for i in range(4))
        cells = _matrix(table.column(4))
        left, lag = np.arange(len(region)), 0
        while True:
            lag += 1
            left = left[left + lag < len(region)]
            left = left[region[left] == region[left + lag]]
            if not len(left):
                return
            for part in np.array_split(left, len(left) // 100_000 + 1):
                right = part + lag
                keep = (linked_to[part] != linked_to[right]) & _may_reach(size[part], size[right], cells[part], cells[right], percent)
                if keep.any():
                    x, y = node[part[keep]], node[right[keep]]
                    yield pa.record_batch([pa.array(np.minimum(x, y)), pa.array(np.maximum(x, y))], ["a", "b"])

    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([held, table]).combine_chunks() if held is not None else table
        if not len(table):
            continue
        region = table.column(0).to_numpy()
        whole = int(np.searchsorted(region == region[-1], True))
        yield from pairs(table.slice(0, whole))
        held = table.slice(whole)
    if held is not None:
        yield from pairs(held)


def _stored(rows: DataFrame) -> DataFrame:
    """``rows`` written to the shared folder and read back; cell counts take a third of a checkpoint's space."""
    path = new_work_dir(rows.sparkSession, "similar-texts")
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.parquet(path)


class _Texts:
    """Shingle sets of one corpus and the exact comparison of pairs of them."""

    def __init__(self, texts: DataFrame, words: int, percent: int) -> None:
        self.texts, self.words, self.percent, self.spark = texts, words, percent, texts.sparkSession
        often = texts.select("text").mapInArrow(partial(_frequent_shingles, words=words), "shingle long, times long")
        top = often.groupBy("shingle").agg(F.sum("times").alias("times")).orderBy(F.desc("times"), "shingle").limit(FREQUENT).toArrow()
        known, times = top["shingle"].to_numpy().view(np.uint64), top["times"].to_numpy()
        order = np.argsort(known)
        self.frequent = self.spark.sparkContext.broadcast((known[order], times[order]))
        self.described = _stored(
            texts.mapInArrow(partial(_described, words=words, frequent=self.frequent), "doc_id long, n_shingles long, digest binary, cells binary, rare long")
        )
        same = self.described.where("n_shingles > 0").groupBy("digest")
        self.nodes = _stored(same.agg(F.min("doc_id").alias("node"), *(F.first(c).alias(c) for c in ("n_shingles", "cells", "rare"))))

    def regions(self) -> DataFrame:
        """(region, node): a region per rare shingle. Hashing the texts again costs less than storing these rows."""
        rarest = self.texts.mapInArrow(partial(_rarest, words=self.words, percent=self.percent, frequent=self.frequent), "node long, rarest array<long>")
        return rarest.join(self.nodes.select("node"), "node", "left_semi").select(F.explode("rarest").alias("region"), "node")

    def exact(self, pairs: DataFrame) -> DataFrame:
        """(a, b, shared, total) of pairs (a, b), on the right side of every limit.

        Half of each hash tells most pairs apart. Where shingles that agree in it could decide, which takes
        a pair very near a limit or two very long texts, the whole hashes are compared.
        """
        rough = self._compared(pairs, whole=False).checkpoint()
        limits = [f"abs(100 * shared - {p} * total)" for p in (self.percent, max(0, 2 * self.percent - 100))]
        near = f"least({', '.join(limits)}) <= 200 * (2 + pow(shared + total, 2) / pow(2, 31))"
        again = rough.where(near).select("a", "b")
        return rough if again.isEmpty() else rough.where(f"NOT {near}").unionByName(self._compared(again, whole=True))

    def _compared(self, pairs: DataFrame, whole: bool) -> DataFrame:
        ends = pairs.select(F.explode(F.array("a", "b")).alias("node")).select(F.pmod("node", F.lit(FILTER_BITS)).alias("slot"))
        words = ends.groupBy(F.expr("slot div 64").alias("at")).agg(F.expr("bit_or(shiftleft(1L, int(slot % 64)))").alias("bits")).toArrow()
        bits = np.zeros(FILTER_BITS // 64 + 1, np.int64)
        bits[words["at"].to_numpy()] = words["bits"].to_numpy()
        wanted = self.spark.sparkContext.broadcast(bits)
        sets = self.texts.mapInArrow(partial(_sets, words=self.words, wanted=wanted, whole=whole), f"node long, shingles array<{'long' if whole else 'int'}>")
        a, b = (sets.select(F.col("node").alias(x), F.col("shingles").alias(f"set_{x}")) for x in "ab")
        shared = pairs.join(a, "a").join(b, "b").select("a", "b", F.size(F.array_intersect("set_a", "set_b")).cast("long").alias("shared"), (F.size("set_a") + F.size("set_b")).alias("sizes"))
        return shared.select("a", "b", "shared", (F.col("sizes") - F.col("shared")).alias("total"))

    def sized(self, regions: DataFrame) -> DataFrame:
        return regions.join(self.nodes.select("node", "n_shingles", "cells"), "node")


def _with_pivots(texts: _Texts, regions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Links of every region's pivot, and the smaller regions (region, node, linked_to, members) left to join."""
    radius_2 = max(0, 2 * texts.percent - 100)
    rare = texts.nodes.select("node", "rare")
    pivots = regions.join(rare, "node").groupBy("region").agg(F.min(F.struct(F.expr("linked_to IS NOT NULL"), "rare", "node")).alias("p"))
    members = regions.join(pivots.select("region", F.col("p.node").alias("pivot")), "region").where("node <> pivot").checkpoint()
    pairs = members.select("pivot", "node").distinct()
    size = texts.nodes.select(F.col("node").alias("pivot"), F.col("n_shingles").alias("pivot_size"), F.col("cells").alias("pivot_cells"))
    possible = texts.sized(pairs).join(size, "pivot").select("pivot", "node", "pivot_size", "n_shingles", "pivot_cells", "cells")
    possible = possible.mapInArrow(partial(_possible, percent=radius_2), "a long, b long").checkpoint()
    near = texts.exact(possible).where(F.expr(f"100 * shared >= {radius_2} * total")).checkpoint()
    inside = F.expr(f"100 * shared >= {texts.percent} * total")
    links = near.where(inside).select("a", "b")
    several = members.groupBy("region").agg(F.count("*").alias("members")).where("members > 1").select("region")
    placed = members.join(several, "region").join(near.select(F.col("a").alias("pivot"), F.col("b").alias("node"), inside.alias("inside")), ["pivot", "node"], "left")
    side = F.expr("CASE WHEN inside IS NULL THEN array(1) WHEN inside THEN array(0) ELSE array(0, 1) END")
    rest = placed.select("region", "pivot", "node", F.expr("IF(inside, pivot, linked_to)").alias("linked_to"), F.explode(side).alias("side"))
    # Near a pivot, the regions that chose it hold much the same members and become one.
    region = F.when(F.col("side") == 0, F.xxhash64("pivot")).otherwise(F.xxhash64("region", "side"))
    rest = rest.groupBy(region.alias("region"), "node").agg(F.max("linked_to").alias("linked_to"))
    counted = rest.groupBy("region").agg(F.count("*").alias("members"), F.expr("min(coalesce(linked_to, node)) <> max(coalesce(linked_to, node))").alias("unlinked"))
    return links, rest.join(counted.where("unlinked"), "region").select("region", "node", "linked_to", "members").checkpoint()


def similar_texts(
    docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text", region_size: int = REGION_SIZE, levels: int = 3
) -> DataFrame:
    """Group texts whose shingle sets are alike: (doc_id, n_shingles, component_id), a row per row of ``docs``.

    Two texts link when 100 * shared shingles >= ``percent`` * all their shingles (``percent`` from
    51 to 100); component_id is the smallest id reachable over links. Texts with equal sets count
    once until the end. A null or empty text has no shingles and links with nothing. Rows with the
    same id are one document, rows without an id are left out, and other columns are not read.
    Regions above ``region_size`` get further pivots, ``levels`` times at most; what is left then is
    compared member by member.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = _Texts(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id IS NOT NULL"), words, percent)
    regions = texts.regions()
    several = regions.groupBy("region").agg(F.count("*").alias("members")).where("members > 1")
    regions = regions.join(several, "region").select("region", "node", F.lit(None).cast("long").alias("linked_to"))
    links, small = [], []
    for level in range(levels):
        found, rest = _with_pivots(texts, regions)
        links.append(found)
        large = F.col("members") > region_size
        small.append(rest.where(~large) if level < levels - 1 else rest)
        regions = rest.where(large).drop("members")
        if regions.isEmpty():
            break
    last = _union(small).select("region", "node", "linked_to")
    rows = texts.sized(last).select("region", "node", "linked_to", "n_shingles", "cells").repartition("region").sortWithinPartitions("region")
    # A member without a pivot stands for itself: another one linked to it needs no comparison either.
    rows = rows.withColumn("linked_to", F.coalesce("linked_to", "node"))
    possible = rows.mapInArrow(partial(_compared, percent=percent), "a long, b long").distinct().checkpoint()
    links.append(texts.exact(possible).where(F.expr(f"100 * shared >= {percent} * total")).select("a", "b"))
    groups = connected_components(_union(links))
    named = texts.nodes.select("digest", "node").join(groups, "node", "left").select("digest", F.coalesce("component", "node").alias("component_id"))
    return texts.described.join(named, "digest", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _union(parts: list[DataFrame]) -> DataFrame:
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole


def one_of_each(docs: DataFrame, similar: Callable[[DataFrame], DataFrame] = similar_texts, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose document is the first of its group, each id once; rows without an id stay."""
    first = similar(docs).where("doc_id = component_id").select(F.col("doc_id").alias(id_col)).distinct()
    return docs.join(first, id_col, "left_semi").dropDuplicates([id_col]).select(docs.columns).unionByName(docs.where(F.col(id_col).isNull()))
