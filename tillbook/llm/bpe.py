"""Byte-level BPE encoding over a lexicon automaton, and decoding.

The frequent words of a corpus are compiled into a minimal acyclic transducer: words share beginnings
and endings as paths through one automaton, and the number of words below each step tells the place of
a word's ids in one array. The automaton is a file that every executor maps into memory. Words outside
it are merged pair by pair in the order of the tokenizer's merge list, with the same result.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.batches import return_memory
from tillbook.llm.pieces import KNOWN_LENGTH, PieceEncoder, joined, pieces, ranges, slices
from tillbook.session import new_work_dir

#: How byte-level BPE tokenizers cut text into words before merging.
WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Words that the lexicon holds at most, the most frequent first.
LEXICON_WORDS = 50_000
#: Occurrences in one task from which a word may enter the lexicon.
LEAST_TIMES = 8
#: Ids that are decoded at a time, unless one text has more.
DECODED_IDS = 2_000_000

Batches = Iterator[pa.RecordBatch]


def byte_symbols() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary: itself if printable, else the next from U+0100."""
    printable = [b for a, z in (("!", "~"), ("¡", "¬"), ("®", "ÿ")) for b in range(ord(a), ord(z) + 1)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class Merges:
    """The merge list of a tokenizer's JSON description, applied to many words at once."""

    def __init__(self, description: str) -> None:
        content = json.loads(description)
        model = content["model"]
        vocabulary, symbols = model["vocab"], byte_symbols()
        self.first = np.array([vocabulary[s] for s in symbols], np.int64)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.results = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        back = {s: b for b, s in enumerate(symbols)}
        self.special = {t["content"]: t["id"] for t in content.get("added_tokens", [])}
        token_bytes = {i: bytes(back[c] for c in t) for t, i in vocabulary.items() if i not in self.special.values()}
        token_bytes |= {i: t.encode() for t, i in self.special.items()}
        #: The bytes of every id; the last entry, which is empty, stands for ids that no token has.
        self.tokens = pa.array([token_bytes.get(i, b"") for i in range(max(token_bytes) + 2)], pa.large_binary())

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The place of each pair in the merge list, or its length."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
        return np.where(self.keys[at] == pair, self.ranks[at], len(self.keys))

    def apply(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words one after another, and where each word's begin, with the end of the last.

        In every round each word merges its pair of lowest rank wherever it occurs.
        """
        none = len(self.keys)
        lengths = np.array([len(w) for w in words], np.int64)
        ids = self.first[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), lengths)
        # The rank of each id with the next one; a word's last has none.
        rank = np.full(len(ids), none)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        rank[inner] = self._ranks(ids[inner], ids[inner + 1])
        done_ids, done_owner = [ids[:0]], [owner[:0]]
        while len(ids):
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            size = np.diff(np.append(starts, len(ids)))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), size)
            gone = lowest == none
            done_ids.append(ids[gone])
            done_owner.append(owner[gone])
            chosen = np.flatnonzero((rank == lowest) & ~gone)
            # Of pairs that overlap, as in "aaa", the first, third and so on merge.
            run = np.flatnonzero(np.append(True, np.diff(chosen) != 1)) if len(chosen) else chosen
            chosen = chosen[(np.arange(len(chosen)) - np.repeat(run, np.diff(np.append(run, len(chosen))))) % 2 == 0]
            ids[chosen] = self.results[rank[chosen]]
            gone[chosen + 1] = True
            merged = np.zeros(len(ids), bool)
            merged[chosen] = True
            ids, owner, rank, merged = ids[~gone], owner[~gone], rank[~gone], merged[~gone]
            # Only pairs with a new id have a new rank.
            changed = merged.copy()
            changed[:-1] |= merged[1:]
            rank[changed] = none
            changed[:-1] &= owner[1:] == owner[:-1]
            changed[-1:] = False
            at = np.flatnonzero(changed)
            rank[at] = self._ranks(ids[at], ids[at + 1])
        ids, owner = np.concatenate(done_ids), np.concatenate(done_owner)
        order = np.argsort(owner, kind="stable")
        return ids[order], np.searchsorted(owner[order], np.arange(len(words) + 1))


@dataclass
class Lexicon:
    """A minimal acyclic transducer from words to ids, as arrays.

    A step is a state and a byte; ``steps`` holds state * 256 + byte ascending. ``before`` counts the
    words that come earlier than any through this step, so the sum along a word's path is its place.
    """

    steps: np.ndarray
    targets: np.ndarray
    before: np.ndarray
    final: np.ndarray
    offsets: np.ndarray
    ids: np.ndarray

    @classmethod
    def build(cls, words: list[bytes], ids: np.ndarray, offsets: np.ndarray) -> Lexicon:
        """``words`` ascend without repeats; the ids of word i are ``ids[offsets[i]:offsets[i + 1]]``."""
        known: dict[tuple, int] = {}
        states: list[tuple[bool, tuple]] = []
        path: list[list] = [[False, []]]

        def close(depth: int) -> None:
            # The ends of the last word are complete; equal ones are kept once.
            while len(path) > depth + 1:
                is_final, steps = path.pop()
                key = (is_final, tuple(steps))
                if key not in known:
                    known[key] = len(states)
                    states.append(key)
                path[-1][1][-1] = (path[-1][1][-1][0], known[key])

        last = b""
        for word in words:
            common = len(os.path.commonprefix([last, word]))
            close(common)
            for byte in word[common:]:
                path[-1][1].append((byte, -1))
                path.append([False, []])
            path[-1][0] = True
            last = word
        close(0)
        states.append((path[0][0], tuple(path[0][1])))
        below = np.zeros(len(states), np.int64)
        rows = []
        for n, (is_final, steps) in enumerate(states):
            count = int(is_final)
            for byte, target in steps:
                rows.append((n * 256 + byte, target, count))
                count += below[target]
            below[n] = count
        table = np.array(rows, np.int64).reshape(-1, 3)
        return cls(*table.T.copy(), np.array([s[0] for s in states]), offsets, ids)

    def places(self, words: list[bytes]) -> np.ndarray:
        """The place of each word in the lexicon, or -1; all words walk the automaton side by side."""
        place = np.full(len(words), -1, np.int64)
        if not len(self.steps):
            return place
        lengths = np.array([len(w) for w in words], np.int64)
        data = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
        starts = np.concatenate(([0], np.cumsum(lengths)[:-1])).astype(np.int64)
        alive, state, count, depth = np.arange(len(words)), np.full(len(words), len(self.final) - 1), np.zeros(len(words), np.int64), 0
        while len(alive):
            ended = lengths[alive] == depth
            here = ended & self.final[state]
            place[alive[here]] = count[here]
            alive, state, count = alive[~ended], state[~ended], count[~ended]
            step = state * 256 + data[starts[alive] + depth]
            at = np.minimum(np.searchsorted(self.steps, step), len(self.steps) - 1)
            found = self.steps[at] == step
            alive, state, count = alive[found], self.targets[at[found]], count[found] + self.before[at[found]]
            depth += 1
        return place

    def save(self, folder: str) -> str:
        """Write the arrays to one file of 64-bit numbers in ``folder`` and return its path."""
        arrays = [np.asarray(getattr(self, n), np.int64) for n in self.__dataclass_fields__]
        store, name = pyarrow.fs.FileSystem.from_uri(folder) if ":" in folder else (pyarrow.fs.LocalFileSystem(), folder)
        store.create_dir(name, recursive=True)
        file = f"{os.path.basename(folder)}.lexicon"
        with store.open_output_stream(f"{name}/{file}") as out:
            out.write(np.array([len(a) for a in arrays], np.int64).tobytes())
            for a in arrays:
                out.write(a.tobytes())
        return f"{folder}/{file}"

    @classmethod
    def open(cls, path: str) -> Lexicon:
        """Map a saved lexicon into memory."""
        whole = np.memmap(path, np.int64, "r")
        count = len(cls.__dataclass_fields__)
        ends = np.cumsum(np.append(count, whole[:count]))
        parts = [whole[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
        parts[3] = parts[3].astype(bool)
        return cls(*parts)


def _word_counts(batches: Batches) -> Batches:
    for batch in batches:
        for texts in slices(batch.column(0)):
            counts = pieces(texts)[0].value_counts()
            often = pc.and_(pc.greater_equal(counts.field(1), LEAST_TIMES), pc.less(pc.binary_length(counts.field(0)), KNOWN_LENGTH))
            counts = counts.filter(often)
            yield pa.record_batch([counts.field(0).cast(pa.string()), counts.field(1)], ["piece", "times"])


def frequent_words(texts: DataFrame, text_col: str = "text", words: int = LEXICON_WORDS) -> list[bytes]:
    """The most frequent words of all texts, ascending, cut as the tokenizer cuts them."""
    counted = texts.select(text_col).mapInArrow(_word_counts, "piece string, times long").groupBy("piece").agg(F.sum("times").alias("times"))
    counts = Counter()
    for row in counted.orderBy(F.desc("times"), "piece").limit(2 * words).collect():
        for word in WORDS.findall(row["piece"]):
            counts[word.encode()] += row["times"]
    return sorted(w for w, _ in sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:words])


@lru_cache(maxsize=2)
def _merges(description: str) -> Merges:
    return Merges(description)


def _cut_words(piece: str, special: dict[str, int]) -> list[str]:
    """The words of a piece and the special tokens between them."""
    parts = regex.split("|".join(f"({regex.escape(s)})" for s in sorted(special, key=len, reverse=True)), piece)
    return [w for p in parts if p for w in ([p] if p in special else WORDS.findall(p))]


def _encode_pieces(new: list[str], merges: Merges, lexicon: Lexicon) -> list[bytes]:
    """The ids of each piece as 32-bit numbers."""
    whole = "\0".join(new)
    special = {s: i for s, i in merges.special.items() if s in whole}
    cut = [_cut_words(p, special) for p in new] if special else list(map(WORDS.findall, new))
    number: dict[str, int] = {}
    words = np.array([number.setdefault(w, len(number)) for own in cut for w in own], np.int64)
    data = [w.encode("utf-8", "replace") for w in number]
    place = lexicon.places(data)
    unseen = np.flatnonzero(place < 0)
    ids, starts = merges.apply([data[i] for i in unseen])
    # All lists of ids behind one another: the lexicon's, the merged ones, then those of special tokens.
    values = [(lexicon.ids, lexicon.offsets), (ids, starts), (np.array(list(special.values()), np.int64), np.arange(len(special) + 1))]
    place[unseen] = len(lexicon.offsets) - 1 + np.arange(len(unseen))
    for n, token in enumerate(special):
        if token in number:
            place[number[token]] = len(lexicon.offsets) - 1 + len(unseen) + n
    lists = pa.concat_arrays([pa.LargeListArray.from_arrays(pa.array(o, pa.int64()), pa.array(v, pa.int64())) for v, o in values])
    found = lists.take(pa.array(place[words]))
    ends = found.offsets.to_numpy()[np.cumsum([0, *map(len, cut)])] * 4
    joined = found.flatten().to_numpy().astype(np.int32)
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(new), [None, pa.py_buffer(ends), pa.py_buffer(joined)]).to_pylist()


@lru_cache(maxsize=1)
def _encoder(description: str, lexicon_file: str) -> PieceEncoder:
    return PieceEncoder(partial(_encode_pieces, merges=_merges(description), lexicon=Lexicon.open(SparkFiles.get(lexicon_file))))


def bpe_coder(texts: DataFrame, tokenizer_file: str, text_col: str = "text") -> tuple[Callable[[Column], Column], Callable[[Column], Column]]:
    """Two functions on columns: ``encode`` from a text to its ids (array of int), ``decode`` from ids to the text.

    The lexicon is compiled from the most frequent words of ``texts`` and affects speed only: ids equal
    those of the tokenizers library for the byte-level BPE described by ``tokenizer_file`` (JSON), with the
    strings of its special tokens read as these tokens and nothing added. Null and empty texts have no ids,
    null and empty id lists give an empty text, ids that no token has are left out, and bytes that are
    not UTF-8 decode to U+FFFD.
    """
    spark = texts.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        content = file.read()
    merges, words = _merges(content), frequent_words(texts, text_col)
    saved = Lexicon.build(words, *merges.apply(words)).save(new_work_dir(spark, "bpe-lexicon"))
    spark.sparkContext.addFile(saved)
    name, description = os.path.basename(saved), spark.sparkContext.broadcast(content)

    @F.arrow_udf("array<int>")
    def encode(column: pa.Array) -> pa.Array:
        coder, out = _encoder(description.value, name), [pa.array([], pa.list_(pa.int32()))]
        for part in slices(column):
            data, starts = coder(part)
            out.append(pa.ListArray.from_arrays(pa.array(starts // 4, pa.int32()), pa.array(np.frombuffer(data, np.int32))))
            del data, starts
        return_memory()
        return pa.concat_arrays(out)

    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        tokens = _merges(description.value).tokens
        lengths = pc.list_value_length(column).fill_null(0).to_numpy(zero_copy_only=False)
        out = [pa.array([], pa.string())]
        for a, b in ranges(lengths, DECODED_IDS):
            ids = column.slice(a, b - a).flatten().fill_null(-1).to_numpy()
            data, starts = joined(tokens, np.where((ids >= 0) & (ids < len(tokens)), ids, len(tokens) - 1), np.cumsum([0, *lengths[a:b]]))
            texts = pa.LargeStringArray.from_buffers(b - a, pa.py_buffer(starts), data)
            try:
                texts.validate(full=True)
            except pa.ArrowInvalid:
                texts = pa.array([t.decode("utf-8", "replace") for t in texts.view(pa.large_binary()).to_pylist()], pa.large_string())
            out.append(texts.cast(pa.string()))
        return pa.concat_arrays(out)

    return encode, decode
