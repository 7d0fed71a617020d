"""Secrets in texts, found through a trigram index of each batch of documents.

Every rule is a regular expression; its parsed form tells which strings a match must contain. Their trigrams
form a Boolean query: all trigrams of one string, for any of the strings. A batch of documents is
indexed by the trigrams that some rule asks for, each with the ascending list of documents that
hold it; a rule runs only on the documents that its query selects. Rules without such a string run
on every document.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from re import _constants as C
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A kind of secret. ``group`` and ``least``: the group whose length counts, and how many characters it has at least."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0

    def spans(self, text: str) -> list[tuple[int, int]]:
        return [m.span() for m in _compiled(self.pattern).finditer(text) if m.end(self.group) - m.start(self.group) >= self.least]


_compiled = lru_cache(maxsize=None)(re.compile)

#: Assigned passwords and tokens, access keys and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{32,}"),
)
#: Further kinds with a fixed beginning.
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]*PRIVATE KEY-----)?"),
    Rule("web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("code_host_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
)
RULES = BASE_RULES + MORE_RULES
#: Different strings up to which a part of a pattern is spelt out.
WORDINGS = 16

Batches = Iterator[pa.RecordBatch]


def _wordings(parsed: Iterable) -> set[str] | None:
    """All small-letter strings that part of a parsed pattern can match, or None if they are too many."""
    out = {""}
    for kind, value in parsed:
        if kind is C.LITERAL:
            own = {chr(value).lower()}
        elif kind is C.IN and all(k is C.LITERAL for k, _ in value):
            own = {chr(v).lower() for _, v in value}
        elif kind is C.BRANCH:
            branches = [_wordings(b) for b in value[1]]
            own = None if None in branches else set().union(*branches)
        elif kind is C.SUBPATTERN:
            own = _wordings(value[-1])
        elif kind is C.MAX_REPEAT and value[:2] == (0, 1):
            own = _wordings(value[2])
            own = own and own | {""}
        else:
            own = {""} if kind in (C.ASSERT, C.ASSERT_NOT, C.AT) else None
        if own is None or len(out) * len(own) > WORDINGS:
            return None
        out = {a + b for a in out for b in own}
    return out


def mandatory_strings(pattern: str) -> list[str]:
    """Small-letter strings of three characters or more, one of which every match of ``pattern`` contains; none if it has no such."""
    parsed, best, at = list(_parser.parse(pattern)), [], 0
    while at < len(parsed):
        to, found = at, None
        while to < len(parsed) and (more := _wordings(parsed[at : to + 1])) is not None:
            to, found = to + 1, more if min(map(len, more)) >= min(map(len, found or [""])) else found
        if found and min(map(len, found)) > max(2, min(map(len, best), default=0)):
            best = sorted(found)
        at = max(to, at + 1)
    return best


@lru_cache(maxsize=None)
def trigram_query(pattern: str) -> list[list[int]]:
    """The trigrams of a pattern's mandatory strings as numbers: a match has all of one inner list."""
    data = [n.encode() for n in mandatory_strings(pattern)]
    return [[b[i] << 16 | b[i + 1] << 8 | b[i + 2] for i in range(len(b) - 2)] for b in data]


def _small_letters() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


_SMALL = _small_letters()


class TrigramIndex:
    """Documents by the trigrams they contain, for a given set of trigrams; A-Z count as a-z."""

    def __init__(self, texts: Sequence[bytes], trigrams: Sequence[int]) -> None:
        self.postings: dict[int, np.ndarray] = {}
        wanted = np.unique(np.array(trigrams, np.uint32))
        starts = np.zeros(1 << 16, bool)
        starts[wanted >> 8] = True
        found, documents = [np.empty(0, np.uint32)], [np.empty(0, np.int64)]
        for i, text in enumerate(texts):
            b = _SMALL[np.frombuffer(text, np.uint8)].astype(np.uint32)
            at = np.flatnonzero(starts[b[:-2] << 8 | b[1:-1]]) if len(b) > 2 else ()
            if len(at):
                own = np.unique(b[at] << 16 | b[at + 1] << 8 | b[at + 2])
                found.append(own)
                documents.append(np.full(len(own), i))
        trigram, document = np.concatenate(found), np.concatenate(documents)
        order = np.argsort(trigram, kind="stable")
        trigram, document = trigram[order], document[order]
        for t in wanted.tolist():
            a, b = np.searchsorted(trigram, [t, t + 1])
            self.postings[t] = document[a:b]

    def select(self, query: list[list[int]]) -> np.ndarray:
        """Documents that hold all trigrams of at least one list."""
        chosen = [np.empty(0, np.int64)]
        for every in query:
            lists = sorted((self.postings[t] for t in set(every)), key=len)
            both = lists[0]
            for other in lists[1:]:
                both = np.intersect1d(both, other, assume_unique=True)
            chosen.append(both)
        return np.unique(np.concatenate(chosen))


def _scanned(batches: Batches, rules: tuple[Rule, ...]) -> Batches:
    queries = [trigram_query(r.pattern) for r in rules]
    trigrams = [t for q in queries for every in q for t in every]
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        texts = [t or "" for t in batch.column("text").to_pylist()]
        index = TrigramIndex([t.encode("utf-8", "replace") for t in texts], trigrams)
        spans: list[list[tuple]] = [[] for _ in texts]
        for n, (rule, query) in enumerate(zip(rules, queries, strict=True)):
            for i in index.select(query).tolist() if query else range(len(texts)):
                spans[i] += [(a, n, b) for a, b in rule.spans(texts[i])]
        found = [[{"kind": rules[n].kind, "start": a, "end": b} for a, n, b in sorted(own)] for own in spans]
        kept = [n for n in batch.schema.names if n != "text"]
        yield pa.record_batch([*(batch.column(n) for n in kept), pa.array(found, kind)], [*kept, "spans"])


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, spans) per row of ``docs``: an array of (kind, start, end) in code points, end exclusive.

    Spans are ordered by start, then by the order of ``rules``; matches of one rule don't overlap.
    A null or empty text has none.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(partial(_scanned, rules=tuple(rules)), f"doc_id {kind}, spans array<struct<kind: string, start: long, end: long>>")


def _redacted(batches: Batches, rules: tuple[Rule, ...], at: int) -> Batches:
    for batch in batches:
        texts = batch.column(at)
        (found,) = _scanned(iter([pa.record_batch([texts], ["text"])]), rules)
        out = []
        for text, spans in zip(texts.to_pylist(), found.column("spans").to_pylist(), strict=True):
            done, parts = 0, []
            for s in spans:
                if s["end"] > done:
                    parts += [text[done : max(done, s["start"])], f"<{s['kind']}>" if s["start"] >= done else ""]
                    done = s["end"]
            out.append("".join(parts) + text[done:] if spans else text)
        yield pa.RecordBatch.from_arrays([pa.array(out, texts.type) if i == at else c for i, c in enumerate(batch.columns)], schema=batch.schema)


def redact_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES, text_col: str = "text") -> DataFrame:
    """``docs`` with every secret in the text replaced by its kind in angle brackets; overlapping ones become one."""
    return docs.mapInArrow(partial(_redacted, rules=tuple(rules), at=docs.columns.index(text_col)), docs.schema)
