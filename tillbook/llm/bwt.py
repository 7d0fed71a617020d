"""Burrows-Wheeler transforms of shards of strings, merged without sorting their suffixes anew.

Strings count as circular and are read in symbols of several bytes, so the transform lists, for the suffixes
of a shard in order, the symbol before each. To merge shards, the order in which their suffixes interleave is
refined: a round moves every suffix's symbol in front of it, which sorts the interleave by one symbol more,
and needs the transforms alone. Where two neighbours part in a round tells how long a prefix they have in common.
"""

from __future__ import annotations

import numpy as np

#: Places of a shard at most; three numbers below it fit one 64-bit value.
SHARD = 1 << 17


def _dense(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(order, rank) of values that hold their place in the low 21 bits; equal values have one rank."""
    values = np.sort(values)
    order = (values & np.uint64((1 << 21) - 1)).astype(np.int64)
    high = values >> np.uint64(21)
    rank = np.empty(len(values), np.uint64)
    rank[order] = np.concatenate(([0], np.cumsum(high[1:] != high[:-1], dtype=np.uint64)))
    return order, rank


def _symbols(text: np.ndarray, following: np.ndarray, step: int) -> np.ndarray:
    """The symbol of ``step`` bytes from each place on, as a number that keeps their order."""
    values, at = np.zeros(len(text), np.uint64), np.arange(len(text))
    for _ in range(step):
        values, at = values << np.uint64(8) | text[at], following[at]
    return np.unique(values, return_inverse=True)[1].astype(np.uint64)


def _later(start: np.ndarray, size: np.ndarray, places: np.ndarray, by: int) -> np.ndarray:
    """The places ``by`` bytes further on in their circular strings."""
    return start + (places - start + by) % size


def sorted_suffixes(symbols: np.ndarray, start: np.ndarray, size: np.ndarray, step: int, length: int) -> np.ndarray:
    """The places of one shard, ordered by the ``length`` bytes from each on."""
    places = np.arange(len(symbols))
    order, rank = _dense(symbols << np.uint64(21) | places.astype(np.uint64))
    known = step
    while known < length:
        by = min(known, length - known)
        pairs = rank << np.uint64(42) | rank[_later(start, size, places, by)] << np.uint64(21)
        order, rank = _dense(pairs | places.astype(np.uint64))
        known += by
    return order


def merged(transforms: list[np.ndarray], rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """(shard, common): the shard that each place of the merged order comes from, and the symbols shared with the place before.

    ``common`` is cut at ``rounds``. Within a shard the order stays as it is.
    """
    joined = np.concatenate(transforms)
    size = len(joined)
    shard = np.repeat(np.arange(len(transforms), dtype=np.uint8 if len(transforms) < 256 else np.uint32), [len(t) for t in transforms])
    common = np.full(size, rounds, np.int16)
    common[0] = 0
    block, places, low = np.zeros(size, np.int32), np.arange(size, dtype=np.uint64), np.uint64((1 << 32) - 1)
    before = np.empty(size, np.uint64)
    parted = np.ones(size, bool)
    for known in range(rounds):
        before[np.argsort(shard, kind="stable")] = joined
        before <<= np.uint64(32)
        before |= places
        before.sort()
        order = (before & low).view(np.int64)
        before >>= np.uint64(32)
        shard, block = shard[order], block[order]
        parted[1:] = (before[1:] != before[:-1]) | (block[1:] != block[:-1])
        new = parted & (common == rounds)
        if known and not new.any():
            break
        common[new] = known
        np.cumsum(parted, out=block)
    return shard, common


def repeated(text: np.ndarray, sizes: np.ndarray, weights: np.ndarray, length: int) -> np.ndarray:
    """For each byte of the joined strings, whether the ``length`` bytes from it on lie in its string and stand elsewhere too.

    Every string has at least ``length`` bytes. One of weight 2 or more stands for so many equal ones.
    """
    step = next(s for s in range(8, 0, -1) if length % s == 0)
    ends = np.cumsum(sizes)
    start, size = np.repeat(ends - sizes, sizes), np.repeat(sizes, sizes)
    places = np.arange(len(text))
    symbols = _symbols(text, _later(start, size, places, 1), step)
    transforms, suffixes, at = [], [], 0
    while at < len(text):
        to = int(ends[max(np.searchsorted(ends, at + SHARD, side="right") - 1, np.searchsorted(ends, at, side="right"))])
        own = slice(at, to)
        local = np.unique(symbols[own], return_inverse=True)[1].astype(np.uint64)
        order = at + sorted_suffixes(local, start[own] - at, size[own], step, length)
        transforms.append(symbols[_later(start[order], size[order], order, -step)])
        suffixes.append(order)
        at = to
    shard, common = merged(transforms, length // step)
    suffix = np.empty(len(text), np.int64)
    suffix[np.argsort(shard, kind="stable")] = np.concatenate(suffixes)
    whole = places + length <= start + size
    counted = np.where(whole, np.repeat(weights, sizes), 0)[suffix]
    intervals = np.flatnonzero(common < length // step)
    many = np.add.reduceat(counted, intervals) > 1
    out = np.empty(len(text), bool)
    out[suffix] = np.repeat(many, np.diff(np.append(intervals, len(text))))
    return out & whole
