"""Prepare a training corpus: filter, deduplicate, mix and encode the documents of a folder.

Each stage takes what the one before it kept and is written as Parquet, so a
stage that fails can start again from the last table. Tables that only one stage
needs are deleted at its end.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from touchcredit.llm import bpe, line_dedup, mixing, ngram_join, quality
from touchcredit.llm.queries import table, tokenizer_file
from touchcredit.llm.stored import stored_alone


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality.keep_good(docs, quality.fit_quality(docs, table(spark, sf_dir, "labels")))


def distinct_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has."""
    return line_dedup.without_repeated(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return ngram_join.representatives(docs, n=5, percent=80)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed_documents(docs)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document."""
    return bpe.encode_texts(docs, tokenizer_file())


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", distinct_lines),
    ("near duplicates", distinct_documents),
    ("source mix", mixed_sources),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored_alone(spark, partial(stage, spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
