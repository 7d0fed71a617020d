"""Ready-made jobs over a folder of tables (documents, labels, embeddings), one per operator.

Each takes a Spark session and the folder and returns a DataFrame with a row per document or vector.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.batches import bound_batches
from tillbook.llm.bpe import bpe_coder
from tillbook.llm.centroid_clusters import cluster_vectors
from tillbook.llm.embedding_links import link_embeddings
from tillbook.llm.jaccard_join import similar_texts
from tillbook.llm.labelled import crc32_remainder
from tillbook.llm.language import fit_language_models, predict_language
from tillbook.llm.mixing import mix_sources
from tillbook.llm.quality import quality_scores
from tillbook.llm.repeated_passages import remove_repeated
from tillbook.llm.secret_scan import BASE_RULES, find_secrets
from tillbook.llm.token_files import read_token_files, write_token_files
from tillbook.llm.toxicity import toxicity_scores
from tillbook.llm.whitening import whiten
from tillbook.tables import read_table

#: Score from which a text counts as toxic, and as good.
TOXIC, GOOD = 0.7, 0.3
#: The id that ends each document in token files.
END_ID = 2


def byte_bpe_file(folder: str | None = None) -> str:
    """The byte-level BPE vocabulary in a folder of tokenizers, by default that of TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels; the rest is held out."""
    held_out = crc32_remainder("doc_id", 3) == 1
    scores = toxicity_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels").where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of them; the rest is held out."""
    docs, held_out = read_table(spark, data_dir, "documents"), crc32_remainder("doc_id", 3) == 1
    found = predict_language(docs, fit_language_models(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels; the rest is held out."""
    held_out = crc32_remainder("doc_id", 5) == 0
    scores = quality_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels").where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    bound_batches(spark)
    return similar_texts(read_table(spark, data_dir, "documents"), words=3, percent=90)


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more."""
    return link_embeddings(read_table(spark, data_dir, "embeddings"), cosine=0.95)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of secrets in every document."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    base = [r.kind for r in BASE_RULES]
    written = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    own = f"filter(spans, s -> s.kind IN ({', '.join(map(repr, base))}))"
    return found.select(
        "doc_id",
        *(F.expr(f"CAST(size(filter(spans, s -> s.kind = '{k}')) AS LONG)").alias(f"n_{k}") for k in base),
        F.sha2(F.expr(written.format(own)), 256).alias("base_sha256"),
        F.expr(written.format("spans")).alias("spans"),
    )


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to files and read every document back from them."""
    return read_token_files(write_token_files(read_table(spark, data_dir, "documents"), byte_bpe_file(), END_ID))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    mix = mix_sources(read_table(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("times") * F.col("size")).alias("taken"))


def document_bpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    docs = read_table(spark, data_dir, "documents")
    encode, decode = bpe_coder(docs, byte_bpe_file())
    coded = docs.select("doc_id", encode("text").alias("ids"))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(decode("ids"), 256).alias("decoded_sha256"),
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight clusters of the embeddings after ten rounds, with the distance of every vector from its centroid."""
    return cluster_vectors(read_table(spark, data_dir, "embeddings"), clusters=8, rounds=10)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of all documents after removal of passages of 200 bytes that stand in more than one place."""
    cut = remove_repeated(read_table(spark, data_dir, "documents"), length=200)
    return cut.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinates of every embedding along the four directions of largest variance, each scaled to variance 1."""
    return whiten(read_table(spark, data_dir, "embeddings"), components=4)
