"""Token-id files: all ids of many documents in one array, with Elias-Fano coded boundaries.

A file holds consecutive documents by ascending id:

    magic "TBTOKENS", then as 64-bit little-endian numbers: documents, ids, width of an id in bytes,
    and for the two rising lists (document ids less the first, then ends of documents): first value,
    low bits per value, bytes of the low part, bytes of the high part, bytes of the select table;
    the id array; then each list's low part, high part and select table.

A rising list of n values below u is stored in about 2 + log2(u / n) bits a value: the low bits side
by side, the high bits as gaps between ones in a bit string. The select table notes where every 256th
one stands, so the i-th value is found without reading the list.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import islice
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillbook.llm.id_ranges import with_range
from tillbook.llm.pieces import PieceEncoder, slices
from tillbook.session import new_work_dir

MAGIC = b"TBTOKENS"
#: Ones between two entries of a select table.
STEP = 256
#: Distinct pieces of text whose ids a writing task keeps; the library takes long to encode them again.
KEPT_PIECES = 1_000_000
HEADER = struct.Struct("<8s13q")

Batches = Iterator[pa.RecordBatch]


@dataclass
class RisingList:
    """An Elias-Fano coded list of rising 64-bit numbers."""

    size: int
    first: int
    low_bits: int
    low: np.ndarray
    high: np.ndarray
    select: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> RisingList:
        values = np.asarray(values, np.int64)
        first = int(values[0]) if len(values) else 0
        rest = (values - first).astype(np.uint64)
        span = int(rest[-1]) if len(rest) else 0
        bits = max(0, (span // max(1, len(rest))).bit_length() - 1)
        low = np.packbits(((rest[:, None] >> np.arange(bits, dtype=np.uint64)) & np.uint64(1)).astype(np.uint8), bitorder="little")
        ones = (rest >> np.uint64(bits)).astype(np.int64) + np.arange(len(rest))
        high = np.zeros(int(ones[-1]) + 1 if len(ones) else 0, np.uint8)
        high[ones] = 1
        return cls(len(values), first, bits, low, np.packbits(high, bitorder="little"), ones[::STEP].astype("<i8"))

    def _low(self, i: int) -> int:
        start = i * self.low_bits
        piece = self.low[start // 8 : (start + self.low_bits + 7) // 8].tobytes()
        return (int.from_bytes(piece, "little") >> start % 8) & ((1 << self.low_bits) - 1)

    def __getitem__(self, i: int) -> int:
        """The i-th value, from the nearest entry of the select table on."""
        at, left = int(self.select[i // STEP]), i % STEP
        byte = at // 8
        bits = np.unpackbits(self.high[byte : byte + 64], bitorder="little")
        bits[: at % 8] = 0
        while (there := int(bits.sum())) <= left:
            left, byte = left - there, byte + 64
            bits = np.unpackbits(self.high[byte : byte + 64], bitorder="little")
        one = byte * 8 + int(np.flatnonzero(bits)[left])
        return self.first + ((one - i) << self.low_bits | self._low(i))

    def values(self) -> np.ndarray:
        """All values at once."""
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[: self.size]
        bits = np.unpackbits(self.low, bitorder="little")[: self.size * self.low_bits].reshape(self.size, self.low_bits)
        low = (bits.astype(np.int64) << np.arange(self.low_bits)).sum(axis=1)
        return self.first + ((ones - np.arange(self.size)) << self.low_bits) + low

    def parts(self) -> tuple[bytes, bytes, bytes]:
        return self.low.tobytes(), self.high.tobytes(), self.select.tobytes()


class TokenFile:
    """An open token file; ids stay on disk until they are asked for."""

    def __init__(self, path: str) -> None:
        store, name = _store(path)
        self.source = store.open_input_file(name)
        magic, self.documents, self.tokens, self.width, *lists = HEADER.unpack(self.source.read_at(HEADER.size, 0))
        if magic != MAGIC:
            raise ValueError(f"{path} is not a token file")
        at, found = HEADER.size + self.tokens * self.width, []
        for first, low_bits, *sizes in (lists[:5], lists[5:]):
            parts = []
            for size in sizes:
                parts.append(self.source.read_at(size, at))
                at += size
            found.append(RisingList(self.documents, first, low_bits, np.frombuffer(parts[0], np.uint8), np.frombuffer(parts[1], np.uint8), np.frombuffer(parts[2], "<i8")))
        self.doc_ids, self.ends = found

    def ids(self, start: int, end: int) -> np.ndarray:
        data = self.source.read_at((end - start) * self.width, HEADER.size + start * self.width)
        return np.frombuffer(data, f"<u{self.width}")

    def document(self, i: int) -> np.ndarray:
        """The ids of the i-th document, found through the select tables."""
        return self.ids(self.ends[i - 1] if i else 0, self.ends[i])


def _store(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    if not urlsplit(path).scheme:
        return pyarrow.fs.LocalFileSystem(), path
    return pyarrow.fs.FileSystem.from_uri(path)


def write_token_file(path: str, doc_ids: list[int], ends: list[int], chunks: list[bytes | pa.Buffer], width: int) -> None:
    """Write a file under another name and give it its own once it is whole, so a repeated task does no harm."""
    lists = [RisingList.of(np.array(x, np.int64)) for x in (doc_ids, ends)]
    parts = [x.parts() for x in lists]
    sizes = [n for x, own in zip(lists, parts, strict=True) for n in (x.first, x.low_bits, *map(len, own))]
    store, name = _store(path)
    store.create_dir(os.path.dirname(name), recursive=True)
    unfinished = f"{name}.{os.getpid()}.{os.urandom(4).hex()}"
    with store.open_output_stream(unfinished) as out:
        out.write(HEADER.pack(MAGIC, len(doc_ids), ends[-1] if ends else 0, width, *sizes))
        for chunk in chunks:
            out.write(chunk)
        for own in parts:
            for part in own:
                out.write(part)
    store.move(unfinished, name)


@lru_cache(maxsize=1)
def _encoder(tokenizer: str, width: int) -> PieceEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    library = Tokenizer.from_str(tokenizer)
    library.no_truncation()
    library.no_padding()

    def encode(new: list[str]) -> Iterator[bytes]:
        for i in range(0, len(new), 10_000):
            for found in library.encode_batch_fast(new[i : i + 10_000], add_special_tokens=False):
                yield np.array(found.ids, f"<u{width}").tobytes()

    return PieceEncoder(encode, KEPT_PIECES)


def _written(batches: Batches, folder: str, tokenizer, width: int, end_id: int) -> Batches:
    """Writes a file for every part; the rows come ordered by part and id."""
    encode, end = _encoder(tokenizer.value, width), end_id.to_bytes(width, "little")
    part, doc_ids, ends, chunks, size = None, [], [], [], 0

    def finished() -> pa.RecordBatch:
        path = f"{folder}/{part:06d}.tokens"
        write_token_file(path, doc_ids, ends, chunks, width)
        return pa.record_batch([[part], [path], [len(doc_ids)], [size]], ["part", "path", "documents", "tokens"])

    for batch in batches:
        rows = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
        for texts in slices(batch.column(2)):
            data, starts = encode(texts)
            for (own, doc_id), a, b in zip(islice(rows, len(texts)), starts[:-1].tolist(), starts[1:].tolist(), strict=True):
                if own != part:
                    if part is not None:
                        yield finished()
                    part, doc_ids, ends, chunks, size = own, [], [], [], 0
                chunks += [data[a:b], end]
                size += (b - a) // width + 1
                doc_ids.append(doc_id)
                ends.append(size)
    if part is not None:
        yield finished()


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int, folder: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text and write the ids by ascending document id: (part, path, documents, tokens, start) per file.

    ``start`` counts the ids in all files before. Each document's ids end with ``end_id``; a null or
    empty text has only that. ``tokenizer_file`` is a JSON file of the tokenizers library, read once by
    the caller's process. The files go to a new folder in the cluster's shared one unless ``folder`` is
    given. Rows without an id are left out; rows that share an id follow each other by text.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()
    width = 2 if max(end_id, Tokenizer.from_str(tokenizer).get_vocab_size()) < 1 << 16 else 4
    folder = folder or new_work_dir(spark, "token-files")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id IS NOT NULL")
    rows = with_range(texts, "doc_id").select("part", "doc_id", "text").repartition("part").sortWithinPartitions("part", "doc_id", "text")
    write = partial(_written, folder=folder, tokenizer=spark.sparkContext.broadcast(tokenizer), width=width, end_id=end_id)
    schema = "part long, path string, documents long, tokens long"
    files = sorted(rows.mapInArrow(write, schema).collect(), key=lambda r: r["part"])
    listed, start = [], 0
    for file in files:
        listed.append((*file, start))
        start += file["tokens"]
    return spark.createDataFrame(listed, f"{schema}, start long")


def _read(batches: Batches) -> Batches:
    for batch in batches:
        for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            file = TokenFile(path)
            ends, doc_ids = file.ends.values(), file.doc_ids.values()
            starts = np.concatenate(([0], ends[:-1]))
            for a in range(0, len(ends), 500):
                b = min(a + 500, len(ends))
                ids = file.ids(int(starts[a]), int(ends[b - 1])).astype("<u4")
                own = [ids[x - starts[a] : y - starts[a]] for x, y in zip(starts[a:b], ends[a:b], strict=True)]
                arrays = [pa.array(doc_ids[a:b]), pa.array(starts[a:b] + start), pa.array([len(x) for x in own], pa.int64()), pa.array([zlib.crc32(x) for x in own], pa.int64())]
                yield pa.record_batch(arrays, ["doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_files(files: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) per document of the listed files (path, start), read from disk.

    ids_crc32 is the checksum of the document's ids as unsigned 32-bit little-endian numbers.
    """
    spread = files.select("path", "start").repartition(max(1, files.count()), "path")
    return spread.mapInArrow(_read, "doc_id long, start long, n_tokens long, ids_crc32 long")
