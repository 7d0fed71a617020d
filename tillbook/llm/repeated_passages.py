"""Removal of long passages that stand in more than one place of a corpus.

Texts are cut into segments at anchors that depend on the text nearby (``segments``), so whatever repeats
meets under one key. Equal segments are counted and represented by one. Where different segments share a
key, tasks build Burrows-Wheeler transforms of small shards of them and merge these (``bwt``); intervals of the
merged order whose neighbours share a long enough prefix are the repeated strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.bwt import repeated
from tillbook.llm.segments import segments
from tillbook.session import ensure_checkpoint_dir

#: Different segments under one key up to which one task merges them; beyond, their strings are grouped one by one.
KINDS = 2_000
#: Bytes of segments that are merged in one go, unless one key has more.
TASK_BYTES = 1 << 18

Batches = Iterator[pa.RecordBatch]


def _cut(batches: Batches, length: int, core: int, counted: bool) -> Batches:
    """All segments of the texts, or with ``counted`` the first of equal ones in a slice and their number ``n``."""
    names = ["key", "digest", "doc_id", "start", "strings", *(["n"] if counted else [])]
    for batch in batches:
        for text, start, strings, key, digest in segments(batch.column(1), length, core):
            rows = [key, digest, text, start.astype(np.int32), strings.astype(np.int32)]
            if counted:
                order = np.lexsort((digest, key))
                first = np.flatnonzero(np.concatenate(([True], (np.diff(key[order]) != 0) | (np.diff(digest[order]) != 0))))
                rows = [*(r[order[first]] for r in rows), np.diff(np.append(first, len(order)))]
            arrays = [pa.array(r) for r in rows]
            arrays[2] = batch.column(0).take(arrays[2])
            yield pa.record_batch(arrays, names)


def _whole_keys(batches: Batches) -> Iterator[pa.Table]:
    """Rows that come ordered by key, in tables of about TASK_BYTES that never part a key."""
    held: list[pa.RecordBatch] = []
    for batch in _with_end(batches):
        if batch is not None:
            held.append(batch)
            if sum(b.nbytes for b in held) < 16 * TASK_BYTES:
                continue
        if not held:
            return
        table = pa.Table.from_batches(held).combine_chunks()
        key = table["key"].to_numpy()
        size = np.cumsum(table["strings"].to_numpy())
        firsts = np.append(np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1]))), len(key))
        end = len(key) if batch is None else int(firsts[-2])
        at = 0
        while at < end:
            full = np.searchsorted(size, (size[at - 1] if at else 0) + TASK_BYTES // 4)
            to = min(end, int(firsts[np.searchsorted(firsts, max(full, at + 1))]))
            yield table.slice(at, to - at)
            at = to
        held = table.slice(end).to_batches()


def _with_end(batches: Batches) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _repeats(batches: Batches, length: int) -> Batches:
    """(key, digest, begin, end): runs of strings that stand elsewhere too, in segments that occur once."""
    for table in _whole_keys(batches):
        key, digest = table["key"].to_numpy(), table["digest"].to_numpy()
        parts = table["part"].combine_chunks()
        sizes = np.array([len(p.as_buffer()) if p.is_valid else 0 for p in parts])
        # Rows of equal ids bring the same segment several times.
        fit = np.concatenate(([True], (key[1:] != key[:-1]) | (digest[1:] != digest[:-1]))) & (sizes == table["strings"].to_numpy() + length - 1)
        if not fit.any():
            continue
        own, sizes = parts.filter(pa.array(fit)), sizes[fit]
        text = np.frombuffer(b"".join(own.to_pylist()), np.uint8)
        flags = np.concatenate(([False], repeated(text, sizes, table["n"].to_numpy()[fit], length), [False]))
        begin, end = np.flatnonzero(~flags[:-1] & flags[1:]), np.flatnonzero(flags[:-1] & ~flags[1:])
        starts = np.cumsum(sizes) - sizes
        row = np.searchsorted(starts, begin, side="right") - 1
        single = table["n"].to_numpy()[fit][row] == 1
        begin, end, row = begin[single], end[single], row[single]
        yield pa.record_batch(
            [pa.array(x) for x in (key[fit][row], digest[fit][row], (begin - starts[row]).astype(np.int32), (end - starts[row]).astype(np.int32))],
            ["key", "digest", "begin", "end"],
        )


def _removed(batches: Batches) -> Batches:
    """(doc_id, n_bytes, kept, spans) from (doc_id, text, found), where found lists covered bytes in any order."""
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        kept, spans, sizes = [], [], []
        for text, found in zip(batch.column(1), batch.column(2), strict=True):
            data = text.as_buffer().to_pybytes() if text.is_valid else b""
            own: list[list[int]] = []
            if found.is_valid:
                start, end = (found.values.field(i).to_numpy() for i in (0, 1))
                order = np.argsort(start, kind="stable")
                start, reach = start[order], np.minimum(np.maximum.accumulate(end[order]), len(data))
                first = np.flatnonzero(np.concatenate(([True], start[1:] > reach[:-1])))
                own = np.stack((start[first], reach[np.append(first[1:] - 1, len(reach) - 1)]), axis=1).tolist()
            cuts = [0, *(x for span in own for x in span), len(data)]
            kept.append(b"".join(data[a:b] for a, b in zip(cuts[::2], cuts[1::2], strict=True)))
            spans.append([{"start": a, "end": b} for a, b in own])
            sizes.append(len(data))
        yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), pa.array(kept, pa.binary()), pa.array(spans, kind)], ["doc_id", "n_bytes", "kept", "spans"])


def _one_by_one(crowded: DataFrame, length: int) -> DataFrame:
    """The same for segments whose key has very many kinds: each string is grouped by its own hash."""
    string = F.xxhash64(F.expr(f"substring(part, at + 1, {length})"))
    each = crowded.withColumn("at", F.explode(F.sequence(F.lit(0), F.col("strings") - 1))).select("key", "digest", "at", "n", string.alias("string"))
    common = each.groupBy("key", "string").agg(F.sum("n").alias("times")).where("times > 1").drop("times")
    return each.where("n = 1").join(common, ["key", "string"]).select("key", "digest", F.col("at").alias("begin"), (F.col("at") + 1).alias("end"))


def remove_repeated(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_bytes, kept, spans) per document: its text without bytes that a repeated passage covers.

    A text counts as UTF-8 bytes. Every string of ``length`` bytes that also starts anywhere else, in another
    document or the same one, overlapping or not, is removed wherever it stands. ``kept`` (binary) is what is
    left and ``spans`` are the longest removed runs, end exclusive. Passages never cross documents.

    A null or empty text stays empty. Texts shorter than ``length`` stay whole. A row that repeats another counts
    as one more document, so both lose their text. Ids must not stand on different texts; rows without an id are
    left out. Further columns are ignored, and an empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    core = max(1, length // 3)
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id IS NOT NULL")
    place = "key long, digest long, doc_id long, start int, strings int"
    seen = docs.mapInArrow(partial(_cut, length=length, core=core, counted=True), f"{place}, n long")
    kinds = seen.repartition("key").groupBy("key", "digest").agg(F.sum("n").alias("n"), F.min(F.struct("doc_id", "start", "strings")).alias("at"))
    kinds = kinds.selectExpr("*", "sum(n) OVER (PARTITION BY key) AS total", "count(*) OVER (PARTITION BY key) AS kinds", "min(n) OVER (PARTITION BY key) AS rarest")
    kinds = kinds.where("total > 1").select("key", "digest", "n", "kinds", "rarest", "at.*").checkpoint()

    texts = docs.repartition("doc_id")
    part = F.expr(f"substring(CAST(text AS BINARY), start + 1, strings + {length - 1})")
    unclear = texts.join(kinds.where("kinds > 1 AND rarest = 1"), "doc_id").select("key", "digest", "n", "kinds", "strings", part.alias("part"))
    shards = unclear.where(F.col("kinds") <= KINDS).select("key", "digest", "n", "strings", "part").repartition("key").sortWithinPartitions("key", "digest")
    found = shards.mapInArrow(partial(_repeats, length=length), "key long, digest long, begin int, end int")
    crowded = _one_by_one(unclear.where(F.col("kinds") > KINDS).dropDuplicates(["key", "digest"]), length)
    equal = kinds.where("n > 1").select("key", "digest", F.lit(0).alias("begin"), F.col("strings").alias("end"))
    found = found.unionByName(crowded).unionByName(equal)

    everywhere = docs.mapInArrow(partial(_cut, length=length, core=core, counted=False), place)
    covered = everywhere.join(found, ["key", "digest"]).select("doc_id", F.expr("struct(CAST(start + begin AS BIGINT) AS start, CAST(start + end AS BIGINT) + {} AS end) AS span".format(length - 1)))
    spans = covered.groupBy("doc_id").agg(F.collect_list("span").alias("found"))
    return texts.join(spans, "doc_id", "left").select("doc_id", "text", "found").mapInArrow(
        _removed, "doc_id long, n_bytes long, kept binary, spans array<struct<start: long, end: long>>"
    )
