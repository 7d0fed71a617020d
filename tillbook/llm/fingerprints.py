"""Bottom-k sketches of word shingles as document fingerprints.

A fingerprint holds the ``k`` smallest hashes among a text's distinct shingles, ascending, eight
bytes each. The fingerprint of several parts together is the merge of theirs, so long documents and
whole sources can be fingerprinted piece by piece.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.llm.shingles import shingle_sets

K = 64
WORDS = 5


def _smallest(hashes: np.ndarray, k: int) -> np.ndarray:
    return hashes[:k]


def _read(sketch: bytes | None) -> np.ndarray:
    return np.frombuffer(sketch or b"", dtype=">u8").astype(np.uint64)


def _merged(a: np.ndarray, b: np.ndarray, k: int) -> np.ndarray:
    return _smallest(np.unique(np.concatenate((a, b))), k)


def _resemblance(a: np.ndarray, b: np.ndarray, k: int) -> float:
    union = _merged(a, b, k)
    if not len(union):
        return 1.0
    return len(np.intersect1d(np.intersect1d(union, a, assume_unique=True), b, assume_unique=True)) / len(union)


def _distinct(a: np.ndarray, k: int) -> float:
    return float(len(a)) if len(a) < k else (k - 1) / ((float(a[-1]) + 1) / 2.0**64)


def fingerprint(text: Column, k: int = K, words: int = WORDS) -> Column:
    """The fingerprint of a text (binary); equal texts have equal ones, and a text without words an empty one."""

    @F.arrow_udf("binary")
    def sketch(texts: pa.Array) -> pa.Array:
        return pa.array([_smallest(own, k).astype(">u8").tobytes() for own in shingle_sets(texts, words)], pa.binary())

    return sketch(text)


def _of_two(kind: str, measure):
    arrow = {"double": pa.float64(), "binary": pa.binary()}[kind]

    @F.arrow_udf(kind)
    def pairwise(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([measure(_read(x), _read(y)) for x, y in zip(a.to_pylist(), b.to_pylist(), strict=True)], arrow)

    return pairwise


def merge(a: Column, b: Column, k: int = K) -> Column:
    """The fingerprint of two parts together."""
    return _of_two("binary", lambda x, y: _merged(x, y, k).astype(">u8").tobytes())(a, b)


def resemblance(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of common shingles among all of both texts; 1 when neither has any, nulls count as empty."""
    return _of_two("double", lambda x, y: _resemblance(x, y, k))(a, b)


def containment(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of the first text's shingles that the second has too; 1 when the first has none."""

    def measure(x: np.ndarray, y: np.ndarray) -> float:
        if not len(x):
            return 1.0
        return min(1.0, _resemblance(x, y, k) * _distinct(_merged(x, y, k), k) / _distinct(x, k))

    return _of_two("double", measure)(a, b)


def distinct_shingles(sketch: Column, k: int = K) -> Column:
    """Estimated number of distinct shingles; exact below ``k``."""

    @F.arrow_udf("double")
    def count(sketches: pa.Array) -> pa.Array:
        return pa.array([_distinct(_read(s), k) for s in sketches.to_pylist()], pa.float64())

    return count(sketch)
