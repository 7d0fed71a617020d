"""Mix sources to target weights with the cube method.

Every document starts with the same chance within its source. A flight moves these chances through
the null space of the balancing equations: each step changes the chances of three documents so that
the expected words and the expected number of documents of their source stay as they are, until one
chance reaches 0 or 1. At most two documents per block stay undecided; they fly again together, block
by block, until one block per source is left. Its last few documents land together on the combination
whose words come nearest to the target.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Sequence
from functools import partial
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.session import ensure_checkpoint_dir

#: Target weights of the sources in the order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: Times that a document may be taken at most.
REPEATS = 3
#: Documents that one flight decides together.
BLOCK = 5_000
#: Documents of a source that land together.
LANDING = 14
WORD = r"[^\x20\x09-\x0D]+"


def _coin(seed: int, *key: object) -> float:
    """A number from 0 to 1 that depends on the arguments alone."""
    return int.from_bytes(hashlib.blake2b(repr((seed, *key)).encode(), digest_size=7).digest(), "big") / 2**56


def fly(sizes: Sequence[float], chances: Sequence[float], seed: int) -> list[float]:
    """Chances after a flight: 0 or 1 but for two at most, with equal sums of chances and of size * chance."""
    chances = list(chances)
    held: list[int] = []
    for i, chance in enumerate(chances):
        if not 0 < chance < 1:
            continue
        held.append(i)
        if len(held) < 3:
            continue
        a, b, c = held
        # A direction that leaves both sums unchanged; equal sizes leave room for one of two documents.
        move = (sizes[b] - sizes[c], sizes[c] - sizes[a], sizes[a] - sizes[b])
        if move == (0, 0, 0):
            move = (1.0, -1.0, 0.0)
        up = min((1 - chances[j]) / m if m > 0 else chances[j] / -m for j, m in zip(held, move, strict=True) if m)
        down = min(chances[j] / m if m > 0 else (1 - chances[j]) / -m for j, m in zip(held, move, strict=True) if m)
        step = up if _coin(seed, i, len(chances)) * (up + down) < down else -down
        for j, m in zip(held, move, strict=True):
            chances[j] += step * m
            if chances[j] < 1e-9 or chances[j] > 1 - 1e-9:
                chances[j] = float(round(chances[j]))
        held = [j for j in held if 0 < chances[j] < 1]
    return chances


def nearest_combination(sizes: Sequence[float], wanted: float) -> list[float]:
    """0 or 1 for each of a few sizes, so that the sum of those with 1 is as near to ``wanted`` as it can be."""
    sums = np.zeros(1)
    for size in sizes:
        sums = np.concatenate([sums, sums + size])
    best = int(np.abs(sums - wanted).argmin())
    return [float(best >> i & 1) for i in range(len(sizes))]


def land(sizes: Sequence[float], chances: Sequence[float], seed: int) -> list[float]:
    """Decide every document of one source; ``sizes`` fall.

    The longest documents, with half of the words, fly first, and a coin decides the two that they leave.
    What this adds or takes in words is made good by the chances of the others, which then go the same
    way. The last few land on the combination that comes nearest to what is still owed, so even a source of
    a few long documents comes as near to its target as they allow.
    """
    chances, left, owed = list(chances), [i for i, c in enumerate(chances) if 0 < c < 1], 0.0
    while len(left) > LANDING:
        ahead = list(accumulate(sizes[i] for i in left))
        cut = 1 + bisect_left(ahead, ahead[-1] / 2)
        now, left = left[:cut], left[cut:]
        flown = fly([sizes[i] for i in now], [chances[i] for i in now], seed)
        for i, chance in zip(now, flown, strict=True):
            taken = chance if chance in (0, 1) else float(_coin(seed, i, "landing") < chance)
            owed += sizes[i] * (chances[i] - taken)
            chances[i] = taken
        words = sum(sizes[i] for i in left)
        for i in left if words else ():
            chance = min(1.0, max(0.0, chances[i] + owed / words))
            words -= sizes[i]
            owed -= sizes[i] * (chance - chances[i])
            chances[i] = chance
            if not words:
                break
        left = [i for i in left if 0 < chances[i] < 1]
    last = [sizes[i] for i in left]
    for i, taken in zip(left, nearest_combination(last, owed + sum(sizes[i] * chances[i] for i in left)), strict=True):
        chances[i] = taken
    return chances


def _flight(block: pd.DataFrame, seed: int, last: bool) -> pd.DataFrame:
    block = block.drop(columns="block").sort_values(["size", "order", "doc_id"], ascending=[False, True, True], kind="stable")
    return block.assign(chance=(land if last else fly)(block["size"].tolist(), block["chance"].tolist(), seed))


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, repeats: int = REPEATS) -> DataFrame:
    """(source, source_size, target) from (source, size): shares of all words by weight.

    Sources take the weights in the order of their names' code points, null last. No target exceeds
    ``repeats`` times its source; what is above goes to the others by weight. All that decides is the
    order in which sources fill up, so running sums over the short table of sources give the result.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (place % len(weights) + 1).cast("int"))
    named = totals.withColumn("weight", weight).withColumn("most", F.col("source_size") * float(repeats))
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    # The first source that doesn't fill up at its level sets the level of all that follow.
    open_ = named.withColumn("level", level).withColumn("level", F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level")))
    reached = F.first("level", ignorenulls=True).over(filling.rowsBetween(Window.unboundedPreceding, 0))
    return open_.withColumn("reached", reached).select(
        "source", "source_size", F.coalesce(F.col("reached") * F.col("weight"), F.col("most")).alias("target")
    )


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, repeats: int = REPEATS, seed: int = 1, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source"
) -> DataFrame:
    """(doc_id, size, source_size, target, times) per row: how often the mix takes each document.

    A document is taken the whole number of times that its source's target divided by its size
    gives, and once more or not as the flights decide. Every source comes within a few documents of
    its target in words and in number of documents. Null and empty texts have size 0, and rows without
    an id are left out. The same rows give the same mix. Blocks bound what one task holds, however large a source is.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), size.alias("size")).where("doc_id IS NOT NULL").checkpoint()
    targets = source_targets(rows, weights, repeats)
    ratio = F.when(F.col("source_size") > 0, F.least(F.lit(float(repeats)), F.col("target") / F.col("source_size"))).otherwise(F.lit(0.0))
    placed = rows.alias("r").join(targets.alias("t"), F.expr("r.source <=> t.source")).select("doc_id", "r.source", "size", "source_size", "target", ratio.alias("ratio"))
    placed = placed.withColumn("whole", F.floor("ratio")).withColumn("chance", F.col("ratio") - F.col("whole"))
    placed = placed.withColumn("order", F.xxhash64("doc_id", F.lit(seed)))
    undecided, decided, round_ = placed, [], 0
    while True:
        counts = undecided.groupBy("source").agg(F.count("*").alias("n"))
        largest = counts.agg(F.max("n")).first()[0] or 0
        last = largest <= BLOCK
        blocks = F.greatest(F.lit(1), F.ceil(F.col("n") / BLOCK))
        dealt = undecided.alias("u").join(counts.alias("c"), F.expr("u.source <=> c.source")).select("u.*", F.pmod(F.xxhash64("order", F.lit(round_)), blocks).alias("block"))
        schema = dealt.drop("block").schema
        flown = dealt.groupBy("source", "block").applyInPandas(partial(_flight, seed=seed + round_, last=last), schema).checkpoint()
        done = F.col("chance").isin(0.0, 1.0)
        decided.append(flown.where(done))
        if last:
            break
        undecided, round_ = flown.where(~done), round_ + 1
    whole = decided[0]
    for part in decided[1:]:
        whole = whole.unionByName(part)
    return whole.select("doc_id", "size", "source_size", "target", (F.col("whole") + F.col("chance")).cast("long").alias("times"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them; rows without an id are left out."""
    times = mix_sources(docs, id_col=id_col, **options).where("times > 0").groupBy("doc_id").agg(F.max("times").alias("_times"))
    taken = docs.join(times.withColumnRenamed("doc_id", id_col), id_col)
    return taken.select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col("_times"))).alias("_copy")).drop("_copy")
