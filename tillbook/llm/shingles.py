"""Word shingles of whole texts as 64-bit hashes, computed on Arrow string buffers.

A word is a run of bytes other than space and the five ASCII control blanks; A-Z count as
a-z. Hashes depend on the words alone, so they agree between tasks, runs and tables.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text that are hashed at a time, unless one text is longer; arrays of eight times this size arise.
SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 5
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    """A value per byte; blanks are 0 and capitals equal their small letters."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * _GOLDEN)
    values[65:91] = values[97:123]
    values[[9, 10, 11, 12, 13, 32]] = 0
    return values


def _powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64."""
    out = np.ones(n, dtype=np.uint64)
    done = 1
    while done < n:
        step = np.uint64(pow(base, done, 1 << 64))
        out[done : 2 * done] = out[: min(done, n - done)] * step
        done *= 2
    return out


_VALUES = _byte_values()
_tables: dict[str, np.ndarray] = {"up": _powers(_BASE, 1), "down": _powers(_BASE, 1)}


def power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_tables["up"]) < n:
        size = max(n, SLICE_BYTES + (SLICE_BYTES >> 2))
        _tables["up"] = _powers(_BASE, size)
        _tables["down"] = _powers(pow(_BASE, -1, 1 << 64), size)
    return _tables["up"], _tables["down"]


def byte_slices(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The bytes and the offsets of consecutive texts, about SLICE_BYTES at a time."""
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    bytes_ = np.frombuffer(data or b"", dtype=np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, side="right")) - 1)
        yield bytes_[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to


def _word_hashes(text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and the index of each text's first word (one more at the end)."""
    if not len(text):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    up, down = power_tables(len(text))
    values = _VALUES[text]
    inside = values != 0
    before = np.empty(len(text), dtype=bool)
    before[0] = False
    before[1:] = inside[:-1]
    before[offsets[:-1][offsets[:-1] < len(text)]] = False
    starts = np.flatnonzero(inside & ~before)
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    sums = np.add.reduceat(values * up[: len(text)], starts) * down[starts]
    return mix(sums), np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text its distinct shingles of so many words, as ascending hashes.

    A text with fewer words has one shingle, its whole word sequence; a text without words,
    empty or null, has none.
    """
    for text, offsets in byte_slices(texts):
        hashes, first = _word_hashes(text, offsets)
        mixed = np.zeros(len(hashes), np.uint64)
        for j in range(words):
            mixed[: len(hashes) - j] = mixed[: len(hashes) - j] * _GOLDEN + hashes[j:]
        mixed = mix(mixed)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            if b - a >= words:
                own = np.sort(mixed[a : b - words + 1])
                yield own[np.concatenate(([True], own[1:] != own[:-1]))]
            elif b > a:
                whole = b - a
                for h in hashes[a:b].tolist():
                    whole = (whole * int(_GOLDEN) + h) % (1 << 64)
                yield mix(np.array([whole], np.uint64))
            else:
                yield np.empty(0, np.uint64)
