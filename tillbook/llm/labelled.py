"""Bounded samples of labelled texts to fit classifiers on, and the calibration of their scores."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled rows that a classifier is fitted on at most; the sample of ids fits any broadcast.
SAMPLE_ROWS = 20_000


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int = SAMPLE_ROWS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, text, label, part) of up to ``rows`` labelled rows, taken in the order of a hash of the id.

    ``part``, 0 or 1, splits the sample into a share to learn from and one to calibrate on.
    Rows without an id, a text or a label (0 or 1) are left out.
    """
    known = labels.select(F.col(id_col).alias("doc_id"), F.col(label).cast("double").alias("label")).where("doc_id IS NOT NULL AND label IN (0, 1)")
    chosen = known.orderBy(F.xxhash64("doc_id", F.lit(17)), "doc_id", "label").limit(rows).withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(2)).cast("int"))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where(F.col("text").isNotNull())
    return texts.join(F.broadcast(chosen), "doc_id")


def fit_calibration(scored: DataFrame, raw: str) -> IsotonicRegressionModel:
    """The rising step function from ``raw`` scores to shares of label 1."""
    return IsotonicRegression(featuresCol=raw, labelCol="label", predictionCol="score").fit(scored.select(raw, "label"))


def crc32_remainder(id_col: str, divisor: int) -> Column:
    """crc32 of an id written as text, modulo ``divisor``: assigns documents to fixed folds."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % divisor
