"""The operators applied to the tables of a folder: functions of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.llm import bpe, lexical, licenses, line_dedup, mixing, neighbours, ngram_join, pivots, quality, toxicity, weak_labels

TOKENIZER = "word_bpe_49k.json"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file() -> str:
    """The tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of ids and decoded text, per document."""
    return bpe.encoding_digests(table(spark, folder, "documents"), tokenizer_file())


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and verdict per document; a quarter of the labels is held out."""
    return toxicity.held_out(table(spark, folder, "documents"), table(spark, folder, "labels"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the passages that an earlier document has, and how many were removed."""
    return line_dedup.remove_repeated(table(spark, folder, "documents").select("doc_id", "text"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Three-word shingle count and near-duplicate group of each document, at a similarity of 0.9."""
    return ngram_join.components(table(spark, folder, "documents"), n=3, percent=90)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return neighbours.nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def weakly_labelled_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document, learnt without labels."""
    return weak_labels.score(table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, limits and verdict of the quality rules, per document."""
    documents = table(spark, folder, "documents")
    return quality.judge(documents, quality.fit_quality(documents, table(spark, folder, "labels")))


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices found in each document."""
    return licenses.scan(table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of each document."""
    return mixing.mix(table(spark, folder, "documents"), mixing.word_count(F.col("text"))).drop("text_hash")


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 vectors with the largest inner products of every fiftieth vector, in steps of 1/256."""
    return pivots.top(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5, scale=256)


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 documents that share the most telling words with each benchmark item."""
    return lexical.ranked(table(spark, folder, "documents"), table(spark, folder, "benchmark"), k=10)
