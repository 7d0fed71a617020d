"""Language identification with interpolated Kneser-Ney character models.

The counts of all languages lie in two flat files in the cluster's shared folder: character sequences,
sorted within each language and length, and the running sum of their counts. Processes map these files,
so the models may be larger than anyone's memory.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from tillbook.llm.batches import return_memory
from tillbook.session import new_work_dir

#: Characters that a model looks at: the one it predicts and those before it.
ORDER = 4
#: Letters count modulo this prime, which keeps the Latin ones apart; 0 stands for everything between letters.
LETTERS = 251
#: What Kneser-Ney takes off every count.
DISCOUNT = 0.75
#: Texts from which a language has a rejection limit of its own; with fewer, no thousandth can be told.
ENOUGH_TEXTS = 1_000
#: Nats that a text may cost per letter beyond the calibrated limit.
MARGIN = 0.25
#: The prediction for texts without letters.
UNDETERMINED = "und"

#: Columns that a prediction adds.
FOUND = {"lang_pred": "string", "score": "double", "cross_entropy": "double", "letters": "long", "rejected": "boolean"}

Batches = Iterator[pa.RecordBatch]


@lru_cache(maxsize=1)
def _letter_codes() -> np.ndarray:
    """The code of every code point: 0 unless it is a letter."""
    letters = np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)
    return np.where(letters, 1 + np.arange(sys.maxunicode + 1) % LETTERS, 0).astype(np.uint8)


def _grams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The sequences of ORDER codes of consecutive texts, about a megabyte at a time, and where each text starts.

    Anything between two letters counts as one blank, and every text starts after a blank.
    """
    texts = pc.utf8_lower(texts.cast(pa.large_string()).fill_null(""))
    ends = np.cumsum(pc.binary_length(texts).to_numpy())
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + (1 << 20), side="right")))
        part = texts.slice(at, to - at)
        lengths = pc.utf8_length(part).to_numpy()
        joined = "".join(part.to_pylist()).encode("utf-32-le", "surrogatepass")
        codes = _letter_codes()[np.frombuffer(joined, np.uint32)]
        starts = np.concatenate(([0], np.cumsum(lengths)))
        keep = codes > 0
        keep[1:] |= codes[:-1] > 0
        first = starts[:-1][lengths > 0]
        keep[first] = codes[first] > 0
        kept_before = np.concatenate(([0], np.cumsum(keep)))
        codes, starts = codes[keep], kept_before[starts]
        grams = codes.astype(np.uint32)
        inside = np.arange(len(codes)) - np.repeat(starts[:-1], np.diff(starts))
        for back in range(1, ORDER):
            earlier = np.zeros(len(codes), np.uint32)
            earlier[back:] = codes[:-back]
            grams |= np.where(inside >= back, earlier, 0).astype(np.uint32) << np.uint32(8 * back)
        yield grams, starts
        at = to


def _counts(batches: Batches) -> Batches:
    """(lang, gram, times) of the task's texts."""
    for batch in batches:
        for lang in pc.unique(batch.column(0)).to_pylist():
            own = batch.filter(pc.equal(batch.column(0), lang)).column(1)
            for grams, _ in _grams(own):
                gram, times = np.unique(grams, return_counts=True)
                yield pa.record_batch([pa.array([lang] * len(gram), pa.string()), pa.array(gram.astype(np.int64)), pa.array(times)], ["lang", "gram", "times"])


@lru_cache(maxsize=4)
def _mapped(path: str, kind: str) -> np.ndarray:
    """The numbers in a file: mapped if its folder is mounted, else read."""
    store, name = pyarrow.fs.FileSystem.from_uri(path)
    if isinstance(store, pyarrow.fs.LocalFileSystem):
        return np.memmap(name, kind, "r")
    with store.open_input_file(name) as file:
        return np.frombuffer(file.read_buffer(), kind)


@dataclass
class LanguageModels:
    """Models of several languages over the files in ``folder``, and their rejection limits.

    ``sections`` has the start and end of each language's sequences of ORDER codes, of one less, and so on.
    """

    languages: list[str]
    folder: str
    sections: np.ndarray
    limits: np.ndarray

    def chances(self, wanted: np.ndarray, of: list[int], level: int = 0) -> np.ndarray:
        """For each language in ``of`` the interpolated probability of each sequence's last code after the others."""
        if level == ORDER:
            return np.full((len(of), len(wanted)), 1 / (LETTERS + 1))
        shorter, where = np.unique(wanted & np.uint32((1 << 8 * (ORDER - level - 1)) - 1), return_inverse=True)
        found = self.chances(shorter, of, level + 1)[:, where]
        grams, sums = _mapped(f"{self.folder}/grams", "<u4"), _mapped(f"{self.folder}/sums", "<i8")
        contexts, context = np.unique(wanted & np.uint32(0xFFFFFF00), return_inverse=True)
        for row, i in zip(found, of, strict=True):
            start, end = self.sections[i, level]
            own = grams[start:end]
            first, last = (start + np.searchsorted(own, x) for x in (contexts, contexts + np.uint32(256)))
            total, kinds = (sums[last] - sums[first])[context], (last - first)[context]
            at = np.minimum(start + np.searchsorted(own, wanted), end - 1)
            times = np.where(grams[at] == wanted, sums[at + 1] - sums[at] - DISCOUNT, 0)
            row[:] = np.where(total > 0, (times + DISCOUNT * kinds * row) / np.maximum(total, 1), row)
        return found

    def entropies(self, texts: pa.Array, of: list[int] | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Per slice of texts the letters and blanks scored, and the cost of one in every language, or in those in ``of``."""
        of = list(range(len(self.languages))) if of is None else of
        for grams, starts in _grams(texts):
            kinds, where = np.unique(grams, return_inverse=True)
            sums = np.empty((len(starts) - 1, len(of)))
            for i, cost in enumerate(-np.log(self.chances(kinds, of))):
                total = np.concatenate(([0.0], np.cumsum(cost[where])))
                sums[:, i] = total[starts[1:]] - total[starts[:-1]]
            size = np.diff(starts)
            yield size, sums / np.maximum(size, 1)[:, None]


def _stored_models(counted: DataFrame) -> LanguageModels:
    """Models of all counted sequences (lang, gram, times), without limits."""
    folder = new_work_dir(counted.sparkSession, "language-models")
    counted.write.parquet(f"{folder}/counted")
    level, levels = counted.sparkSession.read.parquet(f"{folder}/counted"), []
    for order in range(ORDER, 0, -1):
        levels.append(level.select("lang", F.lit(ORDER - order).alias("level"), "gram", "times"))
        # Lower orders count in how many different places a sequence continues, not how often it occurs.
        level = level.groupBy("lang", F.col("gram").bitwiseAND((1 << 8 * (order - 1)) - 1).alias("gram")).agg(F.count("*").alias("times"))
    reduce(DataFrame.unionByName, levels).orderBy("lang", "level", "gram").write.parquet(f"{folder}/sorted")
    rows = counted.sparkSession.read.parquet(f"{folder}/sorted")
    sizes = rows.groupBy("lang", "level").count().orderBy("lang", "level").collect()
    ends = np.cumsum([r["count"] for r in sizes], dtype=np.int64)
    sections = np.stack((np.concatenate(([0], ends))[: len(ends)], ends), axis=1).reshape(-1, ORDER, 2)
    store, name = pyarrow.fs.FileSystem.from_uri(folder)
    parts = sorted(f.path for f in store.get_file_info(pyarrow.fs.FileSelector(f"{name}/sorted")) if f.path.endswith(".parquet"))
    with store.open_output_stream(f"{name}/grams") as grams, store.open_output_stream(f"{name}/sums") as sums:
        done = np.zeros(1, "<i8")
        sums.write(done.tobytes())
        for part in parts:
            with store.open_input_file(part) as file:
                for batch in pq.ParquetFile(file).iter_batches(columns=["gram", "times"]):
                    grams.write(batch.column(0).to_numpy().astype("<u4").tobytes())
                    running = done[-1] + np.cumsum(batch.column(1).to_numpy(), dtype="<i8")
                    sums.write(running.tobytes())
                    done = running if len(running) else done
    languages = [r["lang"] for r in sizes[::ORDER]]
    return LanguageModels(languages, folder, sections, np.full((len(languages), 2), np.inf))


def _predicted(batches: Batches, models, text_at: int, kept: list[int]) -> Batches:
    """Per text: the language of least cost, its share of the likelihood, its cost, letters, and whether it is rejected."""
    known: LanguageModels = models.value
    names = np.array([*known.languages, UNDETERMINED], dtype=object)
    for batch in batches:
        out = []
        for size, cost in known.entropies(batch.column(text_at)):
            best = cost.argmin(axis=1)
            least = cost[np.arange(len(best)), best]
            share = 1 / np.exp(-(cost - least[:, None]) * np.minimum(size, 50)[:, None]).sum(axis=1)
            limit = known.limits[best, 0] + known.limits[best, 1] / np.sqrt(np.maximum(size, 1))
            none = size == 0
            out.append((np.where(none, len(known.languages), best), np.where(none, 0, share), np.where(none, np.nan, least), size, none | (least > limit)))
        best, share, least, size, rejected = (np.concatenate(x) for x in zip(*out, strict=True)) if out else (np.empty(0, int),) * 5
        arrays = [pa.array(names[best], pa.string()), pa.array(share, pa.float64()), pa.array(least, pa.float64()), pa.array(size, pa.int64()), pa.array(rejected.astype(bool))]
        yield pa.record_batch([*(batch.column(i) for i in kept), *arrays], [*(batch.schema.names[i] for i in kept), *FOUND])
    return_memory()


def _own_costs(batches: Batches, models) -> Batches:
    """(lang, letters, cost) per text with letters: what one costs in the text's own language."""
    known: LanguageModels = models.value
    for batch in batches:
        for lang in pc.unique(batch.column(0)).to_pylist():
            if lang in known.languages:
                own = batch.filter(pc.equal(batch.column(0), lang)).column(1)
                for size, cost in known.entropies(own, [known.languages.index(lang)]):
                    some = size > 0
                    yield pa.record_batch([pa.array([lang] * int(some.sum()), pa.string()), pa.array(size[some], pa.int64()), pa.array(cost[some, 0])], ["lang", "letters", "cost"])


def _limits(known: DataFrame, models: LanguageModels) -> np.ndarray:
    """Per language the limit of long texts, and what short ones may cost beyond it times the root of their letters."""
    path = f"{models.folder}/costs"
    shared = known.sparkSession.sparkContext.broadcast(models)
    known.mapInArrow(partial(_own_costs, models=shared), "lang string, letters long, cost double").write.parquet(path)
    costs = known.sparkSession.read.parquet(path)
    middles = costs.groupBy("lang").agg(F.expr("percentile_approx(cost, 0.5)").alias("middle"), F.expr("percentile_approx(letters, 0.5)").alias("long"))
    over = costs.join(F.broadcast(middles), "lang").withColumn("over", F.expr("greatest(cost - middle, 0)"))
    rows = over.rollup("lang").agg(
        F.count("*").alias("texts"),
        F.expr("percentile_approx(middle, 0.5)").alias("middle"),
        F.expr("percentile_approx(IF(letters >= long, over, NULL), 0.999, 100000)").alias("long"),
        F.expr("percentile_approx(over * sqrt(letters), 0.999, 100000)").alias("short"),
    )
    found = {r["lang"]: (r["texts"], np.array([r["middle"] + r["long"] + MARGIN, r["short"]])) for r in rows.collect()}
    common = found[None][1]
    return np.array([own if texts >= ENOUGH_TEXTS else np.maximum(own, common) for texts, own in map(found.get, models.languages)])


def fit_language_models(texts: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModels:
    """Count character sequences over all rows with a text and a language, and calibrate the rejection.

    A language's limit lies above the cost per letter of all but a thousandth of its own texts,
    more so for short ones. With few texts it is at least the limit of all languages together.
    """
    known = texts.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang IS NOT NULL AND text IS NOT NULL")
    counted = known.mapInArrow(_counts, "lang string, gram long, times long").groupBy("lang", "gram").agg(F.sum("times").alias("times"))
    found = _stored_models(counted)
    if found.languages:
        found.limits = _limits(known, found)
    return found


def predict_language(docs: DataFrame, models: LanguageModels, id_col: str = "doc_id", text_col: str = "text", with_row: bool = False) -> DataFrame:
    """(doc_id, lang_pred, score, cross_entropy, letters, rejected) per row of ``docs``.

    The language is the one whose model spends least per letter; ``score`` is its share of the
    likelihood over fifty letters at most. A null text or one without a letter is ``und`` with score 0
    and rejected; a text that costs even its best language more than the calibrated limit keeps the
    prediction but is rejected. Without any model all rows are ``und``. ``with_row`` returns all
    columns of ``docs`` before these, except any of the same name, instead of the id alone.
    """
    if with_row:
        rows = docs.drop(*FOUND)
    else:
        rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
        text_col = "text"
    kept = [i for i, name in enumerate(rows.columns) if with_row or name == "doc_id"]
    if not models.languages:
        empty = {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0), "cross_entropy": F.lit(None), "letters": F.lit(0), "rejected": F.lit(True)}
        return rows.select(*(rows.columns[i] for i in kept), *(empty[n].cast(t).alias(n) for n, t in FOUND.items()))
    schema = StructType([rows.schema[i] for i in kept] + [StructField(n, DataType.fromDDL(t)) for n, t in FOUND.items()])
    shared = docs.sparkSession.sparkContext.broadcast(models)
    return rows.mapInArrow(partial(_predicted, models=shared, text_at=rows.columns.index(text_col), kept=kept), schema)
