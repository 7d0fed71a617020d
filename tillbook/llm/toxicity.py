"""Toxicity scores: gradient-boosted trees over dense text features, calibrated on labelled texts."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache, partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.labelled import SAMPLE_ROWS, fit_calibration, labelled_texts

#: Pronouns that address the reader, in English, German, French and Spanish.
SECOND_PERSON = (
    "you", "your", "yours", "you're", "du", "dich", "dir", "dein", "deine", "ihr", "euch", "tu", "toi", "te", "ton",
    "vous", "votre", "tú", "ti", "usted", "ustedes", "vosotros",
)
#: Lengths of the word beginnings that may enter the lexicon beside whole words; inflected forms share them.
STEMS = (4, 5, 6, 7, 8)
#: Entries of the learned lexicon at most.
LEXICON_SIZE = 2_000
#: Odds ratios from which an entry enters the lexicon, and from which it counts as strong.
WEAK, STRONG = np.log(5), np.log(50)
#: Characters within which a pronoun counts as near a lexicon hit.
NEAR = 60
FEATURES = (
    "hits", "strong", "density", "weighted_density", "distinct", "near_reader", "reader_density", "capitals", "punctuation", "exclamation", "obfuscation", "log_chars",
)

Batches = Iterator[pa.RecordBatch]


def _entries(text: str) -> set[str]:
    """Whole words, marked by a closing blank, and word beginnings of a text."""
    words = {"".join(c for c in w if c.isalpha()) if not w.isalpha() else w for w in set(text.lower().split())}
    return {w + " " for w in words if len(w) > 2} | {w[:n] for w in words for n in STEMS if len(w) >= n}


def _entry_counts(batches: Batches) -> Batches:
    """(entry, toxic, clean): in how many labelled texts of the task's batch an entry occurs."""
    for batch in batches:
        counts = (Counter(), Counter())
        for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            counts[int(label)].update(_entries(text))
        both = list(counts[0] | counts[1])
        yield pa.record_batch([pa.array(both, pa.string()), pa.array([counts[1][e] for e in both], pa.int64()), pa.array([counts[0][e] for e in both], pa.int64())], ["entry", "toxic", "clean"])


def learn_lexicon(sample: DataFrame) -> dict[str, float]:
    """Words and word beginnings that mark toxic texts, with their log odds ratio.

    An entry stands in 2 % of the toxic texts, 3 at least, and is 5 times as likely there as in others.
    Longer forms of an entry are left out unless they say clearly more.
    """
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1.0, 0), sizes.get(0.0, 0)
    counts = sample.select("text", "label").mapInArrow(_entry_counts, "entry string, toxic long, clean long").groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1) / ((F.col("clean") + 0.5) / (clean + 1)))
    found = counts.where(F.col("toxic") >= max(3, 0.02 * toxic)).withColumn("odds", odds).where(F.col("odds") >= float(WEAK))
    rows = found.orderBy(F.desc("odds"), "entry").limit(LEXICON_SIZE).collect()
    lexicon = {r["entry"]: float(r["odds"]) for r in rows}
    return {e: w for e, w in lexicon.items() if not any(lexicon.get(e[:n], 0) > w - 0.5 for n in STEMS if n < len(e))}


@lru_cache(maxsize=2)
def _automaton(entries: tuple[tuple[str, float], ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for word in SECOND_PERSON:
        found.add_word(f" {word} ", (0.0, word))
    for entry, weight in entries:
        found.add_word(" " + entry, (weight, entry))
    found.make_automaton()
    return found


def _byte_kinds() -> np.ndarray:
    """Bits of a byte: 1 capital, 2 punctuation, 4 exclamation, 8 letter, 16 digit or sign inside obfuscated words."""
    kinds = np.zeros(256, np.uint8)
    for b in range(128):
        c = chr(b)
        kinds[b] = c.isupper() | 2 * (c.isprintable() and not c.isalnum() and c != " ") | 4 * (c in "!?") | 8 * c.isalpha() | 16 * (c in "0123456789@$*#%&!|+")
    kinds[128:] = 8
    return kinds


_KINDS = _byte_kinds()
_BLANKS = str.maketrans({c: " " for c in "\t\n\r\x0b\x0c.,;:!?\"()[]{}<>/\\|-_"})


def _features(text: str, automaton: ahocorasick.Automaton) -> list[float]:
    plain = f" {text.lower().translate(_BLANKS)} "
    hits, weights, kinds, readers = [], [], set(), []
    for end, (weight, entry) in automaton.iter(plain):
        if weight:
            hits.append(end)
            weights.append(weight)
            kinds.add(entry)
        else:
            readers.append(end)
    near = 0
    if hits and readers:
        # Both lists ascend; the first reader not too far before a hit decides.
        at, ends = np.array([*readers, np.inf]), np.array(hits)
        near = int((at[np.searchsorted(at, ends - NEAR)] <= ends + NEAR).sum())
    bits = _KINDS[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)]
    size = max(1, len(bits))
    letter = bits & 8 > 0
    hidden = np.count_nonzero(letter[:-2] & letter[2:] & (bits[1:-1] & 24 == 16)) if len(bits) > 2 else 0
    share = [np.count_nonzero(bits & bit) / size for bit in (1, 2, 4)]
    strong = sum(w >= STRONG for w in weights)
    return [len(hits), strong, 1000 * len(hits) / size, 1000 * sum(weights) / size, len(kinds), near, 1000 * len(readers) / size, *share, hidden / size, float(np.log1p(len(bits)))]


def _with_features(batches: Batches, lexicon: tuple) -> Batches:
    automaton = _automaton(lexicon)
    for batch in batches:
        rows = np.array([_features(t or "", automaton) for t in batch.column("text").to_pylist()], float).reshape(-1, len(FEATURES))
        kept = [n for n in batch.schema.names if n != "text"]
        yield pa.record_batch([*(batch.column(n) for n in kept), *(pa.array(c) for c in rows.T)], [*kept, *FEATURES])


def text_features(texts: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    """The columns of ``texts`` with the dense features in place of ``text``."""
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in texts.schema if f.name != "text"]
    schema = ", ".join(kept + [f"{n} double" for n in FEATURES])
    return texts.mapInArrow(partial(_with_features, lexicon=tuple(sorted(lexicon.items()))), schema)


def toxicity_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label: str = "toxic", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """(doc_id, score) per row of ``docs``: the calibrated chance that the text is toxic.

    Learns a lexicon, the trees and the calibration from up to ``sample_rows`` rows of ``labels``;
    pass only the labels to learn from. Null and empty texts have all features at 0 and are scored
    like any other. If the labels are all alike or there are none, every score is that label, or 0.
    """
    sample = labelled_texts(docs, labels, label, sample_rows, id_col, text_col).persist()
    seen = {(r["part"], r["label"]) for r in sample.select("part", "label").distinct().collect()}
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    if len(seen) < 4:
        return texts.select("doc_id", F.lit(float({x for _, x in seen} == {1.0})).alias("score"))
    lexicon = learn_lexicon(sample.where("part = 0"))
    vector = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    featured = vector.transform(text_features(sample, lexicon)).select("part", "label", "features").persist()
    trees = GBTClassifier(maxIter=12, maxDepth=4, stepSize=0.3, seed=7).fit(featured.where("part = 0"))
    chance = vector_to_array("probability")[1].alias("chance")
    calibration = fit_calibration(trees.transform(featured.where("part = 1")).select("label", chance), "chance")
    featured.unpersist()
    sample.unpersist()
    scored = trees.transform(vector.transform(text_features(texts, lexicon))).select("doc_id", chance)
    return calibration.transform(scored).select("doc_id", F.expr("greatest(0D, least(1D, score))").alias("score"))
