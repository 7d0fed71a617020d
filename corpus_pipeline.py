"""Prepare a corpus for training: from the documents table to token ids, stage by stage.

Each stage gets the documents that the one before left, stored as Parquet in the cluster's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.batches import bound_batches
from tillbook.llm.bpe import bpe_coder
from tillbook.llm.jaccard_join import one_of_each
from tillbook.llm.language import fit_language_models, predict_language
from tillbook.llm.mixing import mixed_documents
from tillbook.llm.queries import byte_bpe_file
from tillbook.llm.secret_scan import redact_secrets
from tillbook.session import new_work_dir
from tillbook.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or in no language that the corpus itself teaches; ``lang`` becomes the prediction."""
    bound_batches(spark)
    found = predict_language(docs, fit_language_models(docs), with_row=True)
    return found.where("NOT rejected").withColumn("lang", F.col("lang_pred")).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id of each group sharing four fifths of their five-word shingles."""
    bound_batches(spark)
    return one_of_each(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by their kind; every document stays."""
    bound_batches(spark)
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents as often as the target weights of their sources ask for."""
    bound_batches(spark)
    return mixed_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document: (doc_id, source, lang, n_tokens, ids)."""
    bound_batches(spark)
    encode, _ = bpe_coder(docs, byte_bpe_file())
    return docs.select("doc_id", "source", "lang", encode("text").alias("ids")).select("doc_id", "source", "lang", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_similar),
    ("secrets", remove_secrets),
    ("mix", mix_to_weights),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; returns the last one's stored result."""
    folder = new_work_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
