"""Texts cut where byte-level BPE tokenizers cut them anyway, so that each distinct piece is encoded once."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Distinct pieces whose encoding a task keeps unless told otherwise, and their length at most; others are encoded again in each slice.
KNOWN_PIECES, KNOWN_LENGTH = 200_000, 40
#: Bytes of text that are cut at a time, unless one text is longer.
SLICE_BYTES = 4 << 20

BLANK = ord(" ")
#: Bytes that surely begin a visible character; the others may begin white space, as C2, E1, E2 and E3 do in UTF-8.
_VISIBLE = np.arange(256) > BLANK
_VISIBLE[[0xC2, 0xE1, 0xE2, 0xE3]] = False


def ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Consecutive items whose sizes add up to ``limit`` at most, or single larger ones: (first, behind the last)."""
    ends = np.cumsum(sizes)
    at = 0
    while at < len(sizes):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + limit, side="right")))
        yield at, to
        at = to


def slices(texts: pa.Array) -> Iterator[pa.LargeStringArray]:
    """Consecutive texts of about SLICE_BYTES together; null texts become empty ones."""
    texts = texts.cast(pa.large_string()).fill_null("")
    for a, b in ranges(pc.binary_length(texts).to_numpy(zero_copy_only=False), SLICE_BYTES):
        yield texts.slice(a, b - a)


def joined(values: pa.LargeBinaryArray, places: np.ndarray, ends: np.ndarray) -> tuple[pa.Buffer, np.ndarray]:
    """The values at ``places`` joined to one run of bytes, and where in it the places counted by ``ends`` begin."""
    found = values.take(pa.array(places))
    if not len(found):
        return pa.py_buffer(b""), np.zeros(len(ends), np.int64)
    _, offsets, data = found.buffers()
    starts = np.frombuffer(offsets, np.int64)[ends]
    return (data or pa.py_buffer(b""))[: int(starts[-1])], starts


def pieces(texts: pa.LargeStringArray) -> tuple[pa.LargeStringArray, np.ndarray]:
    """The pieces of all texts one after another, and for each text the number of pieces up to its end.

    A blank before a visible character always starts a token, so the texts are cut there.
    """
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    first, last = int(ends[0]), int(ends[-1])
    if first == last:
        return pa.array([], pa.large_string()), np.zeros(len(texts), np.int64)
    text = np.frombuffer(data, np.uint8)[first:last]
    cut = np.zeros(len(text) + 1, bool)
    cut[:-2] = (text[:-1] == BLANK) & _VISIBLE[text[1:]]
    # What follows a text's last blank belongs to the next text.
    cut[ends[1:][np.diff(ends) > 0] - first - 1] = False
    cut[ends - first] = True
    starts = np.flatnonzero(cut)
    found = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts + first), data)
    return found, np.searchsorted(starts, ends[1:] - first)


class PieceEncoder:
    """Encodes texts piece by piece with ``encode``, which takes distinct strings and returns a value for each.

    The values of ``keep`` pieces at most stay in memory.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]], keep: int = KNOWN_PIECES) -> None:
        self.encode, self.keep = encode, keep
        self.known: dict[str, bytes] = {}

    def __call__(self, texts: pa.LargeStringArray) -> tuple[pa.Buffer, np.ndarray]:
        """The values of all pieces of all texts joined, and where each text's begin, with the end of the last."""
        found, upto = pieces(texts)
        coded = found.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        values = list(map(self.known.get, distinct))
        new = [i for i, v in enumerate(values) if v is None]
        for i, value in zip(new, self.encode([distinct[i] for i in new]), strict=True):
            values[i] = value
            if len(self.known) < self.keep and len(distinct[i]) < KNOWN_LENGTH:
                self.known[distinct[i]] = value
        return joined(pa.array(values, pa.large_binary()), coded.indices.to_numpy(), np.append(0, upto))
