"""Predefined corpus jobs. Each applies one operator to a table in a data folder.

Where the operator's output is large, the job returns counts and digests for comparing runs.
"""

from __future__ import annotations

import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
    when,
)

from tallyhouse.llm import (
    bpe,
    chats,
    decontamination,
    language,
    near_duplicates,
    personal_data,
    quality_rules,
    token_store,
    toxicity,
    url_filter,
)
from tallyhouse.sources import files
from tallyhouse.sources.scratch import new_scratch_path

# The crawl policy as (verdict, host, path prefix).
SITE_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

# URL patterns for gambling, adult and spam sites, blocked when no site rule matches.
BLOCKED_PATTERNS = (
    *("^casino^", "^poker^", "^bets^", "^betting^", "^porn^", "^xxx^", "^escorts^"),
    *("^viagra^", "^cheap^*^pills^", "^payday^*^loans^", "^warez^"),
)

TOXICITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``<table>.parquet`` from a data folder."""
    return spark.read.parquet(files.literally(f"{folder}/{table}.parquet"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts per kind and a digest of detector matches."""
    annotated_docs = personal_data.find_personal_data(_read_texts(spark, folder))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")

    return annotated_docs.select(
        "doc_id",
        *map(count_spans, personal_data.DETECTORS),
        sha2(serialize_spans(filter_spans(*personal_data.DETECTORS)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(col("spans")).alias("spans"),
        count_spans(personal_data.DISCOVERED_KIND),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's verdict and the matching site ``rule`` or blocked ``pattern``, if any."""
    sites = files.create_small_dataframe(
        spark, dict.fromkeys(("verdict", "host", "path"), "string"), SITE_RULES
    )
    blocklist = [(url_filter.BLOCK, pattern) for pattern in BLOCKED_PATTERNS]
    patterns = files.create_small_dataframe(
        spark, dict.fromkeys(("verdict", "pattern"), "string"), blocklist
    )
    rules = url_filter.build_site_rules(sites).union(
        url_filter.build_wildcard_rules(patterns)
    )
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    is_site_rule = col("rule_kind") == "site"
    return url_filter.classify_urls(pages, rules).select(
        *("page_id", "host", "path"),
        when(is_site_rule, col("rule")).alias("rule"),
        "verdict",
        when(~is_site_rule, col("rule")).alias("pattern"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 25% holdout set's labels."""
    docs = _read_texts(spark, folder)
    labels = read_table(spark, folder, "labels")
    model = toxicity.train_toxicity_model(docs, labels.where(~_is_held_out()))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% holdout set."""
    docs = read_table(spark, folder, "documents")
    model = language.train_language_model(docs.where(~_is_held_out()))
    return language.identify_languages(docs, model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        size("segments").alias("n_segments"),
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    encoded = bpe.round_trip(read_table(spark, folder, "documents"), bpe.Vocabulary())
    return encoded.select(
        "doc_id",
        "n_tokens",
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document's word 10-gram overlap with the benchmark and the items it matches."""
    docs, items = (
        read_table(spark, folder, table) for table in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "longest_match",
    )


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Store each document's quality metrics and apply the minimal and standard policies."""
    docs = read_table(spark, folder, "documents")
    ledger = quality_rules.write_ledger(docs, new_scratch_path(spark, "ledger"))
    return quality_rules.apply_policy(ledger).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (~quality_rules.MINIMAL.keeps(col("failures"))).alias("base_failed"),
        *("kept", "policy", "failures", "failed_rules"),
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, labelling clusters by their smallest ``doc_id``."""
    return near_duplicates.find_duplicate_clusters(_read_texts(spark, folder))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write each document's token ids, terminated by 0, and read back offsets and checksums."""
    store_path = new_scratch_path(spark, "tokens")
    token_store.write_tokens(
        read_table(spark, folder, "documents"), store_path, end_id=0
    )
    tokens = token_store.read_tokens(spark, store_path)
    return tokens.select(
        "doc_id", "start", "n_tokens", _crc32("token_ids").alias("ids_crc32")
    )


def formatted_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Render conversations as ChatML, dropping duplicates and prefixes of other conversations."""
    return chats.format_chats(read_table(spark, folder, "conversations"))


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set used for model evaluation."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def _crc32(ids_col: str) -> Column:
    """Compute the CRC-32 of token ids encoded as little-endian 32-bit integers."""

    @arrow_udf("bigint")
    def checksum(id_lists: pa.Array) -> pa.Array:
        values = id_lists.values.to_numpy().astype("<i4", copy=False)
        bounds = pairwise(id_lists.offsets.to_pylist())
        return pa.array(
            (zlib.crc32(values[start:end]) for start, end in bounds), pa.int64()
        )

    return checksum(ids_col)
