"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, mask PII and tokenize.

Each stage consumes the previous stage's output. All but the last preserve the input columns and
recompute ``n_chars`` for rows whose text changed. Null or empty text fails the quality rules;
later stages treat it as empty. Duplicate rows are removed in the second stage, and empty input
produces empty output at every stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, xxhash64

from tallyhouse.llm import (
    bpe,
    decontamination,
    near_duplicates,
    personal_data,
    quality_rules,
)
from tallyhouse.llm.queries import read_table
from tallyhouse.operators.shaping import unused_column_name
from tallyhouse.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the default quality policy."""
    return quality_rules.filter_by_policy(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest id in each cluster."""
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that match the benchmark table and drop mostly contaminated documents."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return _rewrite_documents(
        docs, lambda df: decontamination.remove_contamination(df, benchmark_df)
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags without dropping any documents."""
    return _rewrite_documents(docs, personal_data.redact)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document with BPE, replacing ``text`` with ``n_tokens`` and ``token_ids``."""
    return bpe.encode(docs, bpe.Vocabulary()).drop("text")


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", mask_personal_data),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _rewrite_documents(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    if "n_chars" not in docs.columns:
        return transform(docs)
    old_hash_col = unused_column_name(docs, "_before")
    transformed_df = transform(docs.withColumn(old_hash_col, xxhash64("text")))
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    n_chars = when(xxhash64("text") == col(old_hash_col), col("n_chars")).otherwise(
        length
    )
    return transformed_df.withColumn("n_chars", n_chars).drop(old_hash_col)
