"""Texts cut into segments whose borders depend on the text nearby alone.

Every string of ``length`` bytes has an anchor: of the strings of ``core`` bytes in it, the first whose hash is
smallest. Neighbouring strings with the same anchor form a segment. Equal strings have equal anchors at
the same place, wherever they stand, so whatever repeats meets under the hash of its anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tillbook.llm.shingles import SLICE_BYTES, byte_slices, mix, power_tables

_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F))
_PLACE = np.uint64(24)


def _pieces(texts: pa.Array, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, int, int]]:
    """(bytes, offsets, first text, first byte) of a slice at a time; very long texts come in overlapping parts."""
    first = 0
    for text, offsets in byte_slices(texts):
        for at in range(0, max(1, len(text) - length + 1), SLICE_BYTES) if len(offsets) == 2 else (0,):
            part = text[at : at + SLICE_BYTES + length - 1] if len(offsets) == 2 else text
            yield part, np.array([0, len(part)]) if len(offsets) == 2 else offsets, first, at
        first += len(offsets) - 1


def segments(texts: pa.Array, length: int, core: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(text, start, strings, key, digest) of all segments, a slice of the texts at a time.

    A segment holds the ``strings`` strings that start from byte ``start`` of a text on. ``key`` is the hash
    of their anchor and ``digest`` that of the whole segment.
    """
    for text, offsets, first, base in _pieces(texts, length):
        counts = np.maximum(np.diff(offsets) - length + 1, 0)
        if not counts.any():
            continue
        up, down = power_tables(len(text) + 1)
        sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(_VALUES[text] * up[: len(text)], out=sums[1:])
        hashes = mix((sums[core:] - sums[:-core]) * down[: len(text) - core + 1])
        # The place fills the low bits, so the smallest value also tells where it stands.
        lowest = hashes >> _PLACE << _PLACE | np.arange(len(hashes), dtype=np.uint64)
        width, span = length - core + 1, 1
        while 2 * span <= width:
            lowest, span = np.minimum(lowest[:-span], lowest[span:]), 2 * span
        lowest = np.minimum(lowest[: len(text) - length + 1], lowest[width - span :][: len(text) - length + 1])
        owner = np.repeat(np.arange(len(counts)), counts)
        start = np.arange(len(owner)) + (offsets[:-1] - np.cumsum(counts) + counts)[owner]
        anchor = (lowest[start] & np.uint64((1 << int(_PLACE)) - 1)).astype(np.int64)
        cuts = np.flatnonzero(np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1]))))
        strings = np.diff(np.append(cuts, len(start)))
        start, owner = start[cuts], owner[cuts]
        digest = mix((sums[start + strings + length - 1] - sums[start]) * down[start])
        yield first + owner, start - offsets[owner] + base, strings, hashes[anchor[cuts]].view(np.int64), digest.view(np.int64)
