"""Quality scores from compression: texts shrink more with a dictionary made of texts like them."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.labelled import SAMPLE_ROWS, fit_calibration, labelled_texts

#: Bytes of a dictionary, and of the passages that it is made of.
DICTIONARY_BYTES, PASSAGE = 110_000, 200
#: Bytes compressed at a time: short enough for the dictionary to matter all along a text.
BLOCK = 500
LEVEL = 6

Batches = Iterator[pa.RecordBatch]


@lru_cache(maxsize=4)
def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_content_size=False, write_checksum=False)


def _with_difference(batches: Batches, good: bytes, bad: bytes) -> Batches:
    """Replaces ``text`` by how many bytes per byte the good dictionary saves over the bad one."""
    better, worse = _compressor(good).compress, _compressor(bad).compress
    for batch in batches:
        saved = []
        for text in batch.column("text").to_pylist():
            data = (text or "").encode("utf-8", "replace")
            blocks = [data[i : i + BLOCK] for i in range(0, len(data), BLOCK)]
            saved.append(sum(len(worse(b)) - len(better(b)) for b in blocks) / max(1, len(data)))
        kept = [n for n in batch.schema.names if n != "text"]
        yield pa.record_batch([*(batch.column(n) for n in kept), pa.array(saved, pa.float64())], [*kept, "saved"])


def _dictionary(sample: DataFrame, label: float) -> bytes:
    """Passages of labelled texts, from a place in each that a hash picks."""
    start = 1 + F.pmod(F.xxhash64("text"), F.greatest(F.lit(1), F.length("text") - PASSAGE))
    passages = sample.where(F.col("label") == label).select("doc_id", F.col("text").substr(start.cast("int"), F.lit(PASSAGE)).alias("p"))
    passages = passages.orderBy(F.xxhash64("doc_id"), "doc_id", "p").limit(2 * DICTIONARY_BYTES // PASSAGE).collect()
    return "\n".join(r["p"] for r in passages).encode("utf-8", "replace")[:DICTIONARY_BYTES]


def quality_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label: str = "quality", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """(doc_id, score) per row of ``docs``: the calibrated chance that the text is of good quality.

    Two zstandard dictionaries are built from good and from bad texts among up to ``sample_rows``
    rows of ``labels``, and the size difference per byte is calibrated on other rows of that sample;
    pass only the labels to learn from. Null and empty texts have no difference and get the score
    that belongs to it. If the labels are all alike or there are none, every score is that label, or 0.
    """
    sample = labelled_texts(docs, labels, label, sample_rows, id_col, text_col).persist()
    seen = {(r["part"], r["label"]) for r in sample.select("part", "label").distinct().collect()}
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    if len(seen) < 4:
        return texts.select("doc_id", F.lit(float({x for _, x in seen} == {1.0})).alias("score"))
    learned = sample.where("part = 0")
    measure = partial(_with_difference, good=_dictionary(learned, 1.0), bad=_dictionary(learned, 0.0))
    calibration = fit_calibration(sample.where("part = 1").select("text", "label").mapInArrow(measure, "label double, saved double"), "saved")
    sample.unpersist()
    id_type = texts.schema["doc_id"].dataType.simpleString()
    scored = texts.mapInArrow(measure, f"doc_id {id_type}, saved double")
    return calibration.transform(scored).select("doc_id", F.expr("greatest(0D, least(1D, score))").alias("score"))
