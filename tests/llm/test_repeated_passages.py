"""Removal of repeated passages against a plain count of all strings."""

import random
from collections import Counter

import numpy as np
import pytest

from tillbook.llm import bwt, repeated_passages
from tillbook.llm.repeated_passages import remove_repeated


def expected(texts, length):
    """(kept, spans) of every text, by counting each string of ``length`` bytes."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        edges = [i for i in range(len(d) + 1) if (gone[i - 1] if i else 0) != (gone[i] if i < len(d) else 0)]
        out.append((bytes(b for b, g in zip(d, gone) if not g), list(zip(edges[::2], edges[1::2]))))
    return out


def made_up(seed, count=120):
    """Invented texts with shared passages, copies, edited copies, runs of one letter and odd rows."""
    rnd = random.Random(seed)

    def prose(n):
        return " ".join("".join(rnd.choice("abcdeé") for _ in range(rnd.randint(2, 6))) for _ in range(n))

    passages = [prose(rnd.randint(5, 60)) for _ in range(6)]
    texts = [None, "", "x", "a" * 700, "a" * 450 + prose(5), "ab" * 300, prose(3000) + passages[0]]
    for _ in range(count):
        parts = [prose(rnd.randint(0, 40)), rnd.choice(passages), prose(rnd.randint(0, 40))]
        texts.append(" ".join(parts) if rnd.random() < 0.7 else texts[rnd.randrange(len(texts))])
        if rnd.random() < 0.2 and texts[-1]:
            at = rnd.randrange(len(texts[-1]))
            texts[-1] = texts[-1][:at] + "!" + texts[-1][at + 1 :]
    return texts


@pytest.mark.parametrize("kinds,shard,length", [(2_000, 1 << 17, 200), (3, 1 << 17, 200), (2_000, 2_000, 50)])
def test_removal_equals_plain_count(spark, monkeypatch, kinds, shard, length):
    monkeypatch.setattr(repeated_passages, "KINDS", kinds)
    monkeypatch.setattr(bwt, "SHARD", shard)
    texts = made_up(length + kinds)
    docs = spark.createDataFrame([(i, t, "k", 0) for i, t in enumerate(texts)], "doc_id long, text string, key string, n int").repartition(5)
    got = {r.doc_id: (bytes(r.kept), [tuple(s) for s in r.spans], r.n_bytes) for r in remove_repeated(docs, length).collect()}
    for i, (kept, spans) in enumerate(expected(texts, length)):
        assert got[i] == (kept, spans, len((texts[i] or "").encode())), i


def test_repeated_rows_and_rows_without_id(spark):
    text = "".join(chr(97 + i ** 3 % 1009 % 26) for i in range(300))
    rows = [(1, text), (1, text), (None, text), (2, text[::-1])]
    got = sorted((r.doc_id, len(r.kept)) for r in remove_repeated(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == [(1, 0), (1, 0), (2, 300)]


def test_empty_table(spark):
    assert remove_repeated(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_very_long_text_is_cut_in_parts(spark):
    rnd = np.random.default_rng(2)
    text = "".join(map(chr, rnd.integers(97, 123, 5_000_000).tolist()))
    docs = spark.createDataFrame([(1, text), (2, text[2_097_000:2_097_600])], "doc_id long, text string")
    got = {r.doc_id: (len(r.kept), [tuple(s) for s in r.spans]) for r in remove_repeated(docs).collect()}
    assert got == {1: (4_999_400, [(2_097_000, 2_097_600)]), 2: (0, [(0, 600)])}
