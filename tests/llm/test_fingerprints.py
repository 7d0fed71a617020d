"""Fingerprints against exact shares of common shingles, on invented texts."""

import random
import re

from pyspark.sql import functions as F

from tillbook.llm.fingerprints import containment, distinct_shingles, fingerprint, merge, resemblance


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_estimates_are_near_the_exact_shares(spark):
    rnd = random.Random(5)
    words = [f"w{i}" for i in range(30_000)]
    pairs = [(None, ""), ("", "a b"), ("A b", "a  B"), ("one two three four five six", "one two three four five seven"), (" ".join(words), " ".join(words[:15_000]))]
    for _ in range(40):
        a = rnd.sample(words, rnd.randint(5, 3_000))
        pairs.append((" ".join(a), " ".join(a[: rnd.randint(1, len(a))] + rnd.sample(words, rnd.randint(0, 500)))))
    rows = spark.createDataFrame([(i, *p, b"x") for i, p in enumerate(pairs)], "doc_id int, a string, b string, own binary").repartition(3)
    k = 256
    marks = rows.select("doc_id", fingerprint(F.col("a"), k).alias("x"), fingerprint(F.col("b"), k).alias("y"))
    got = marks.select(
        "doc_id",
        resemblance(F.col("x"), F.col("y"), k).alias("like"),
        containment(F.col("x"), F.col("y"), k).alias("inside"),
        distinct_shingles(merge(F.col("x"), F.col("y"), k), k).alias("both"),
    )
    for r in got.collect():
        a, b = map(shingles, pairs[r.doc_id])
        exact = len(a | b) <= k
        assert abs(r.like - (len(a & b) / len(a | b) if a | b else 1)) <= (1e-12 if exact else 0.16)
        assert abs(r.inside - (len(a & b) / len(a) if a else 1)) <= (1e-12 if exact else 0.25)
        assert abs(r.both - len(a | b)) <= (0 if exact else 0.3 * len(a | b))


def test_parts_merge_to_the_whole(spark):
    words = [f"w{i}" for i in range(3_000)]
    rows = spark.createDataFrame([(" ".join(words), " ".join(words[:1_004]), " ".join(words[1_000:]))], "whole string, a string, b string")
    got = rows.select(fingerprint(F.col("whole")).alias("whole"), merge(fingerprint(F.col("a")), fingerprint(F.col("b"))).alias("merged")).first()
    assert got.whole == got.merged


def test_empty_table(spark):
    assert spark.createDataFrame([], "text string").select(fingerprint(F.col("text"))).count() == 0
