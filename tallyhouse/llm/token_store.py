"""Store a tokenized corpus as ORC files, sorted by ``doc_id``, for training jobs to read.

``tokens`` holds one row per document. ORC stores a stripe's token ids as one run-length encoded
integer stream, so stripes are read independently and in parallel. Row indexes and Bloom filters on
``doc_id`` let a lookup skip nearly all stripes. ``shards`` holds each file's token offset in the
whole corpus; it is written last, so a store without it is incomplete.

A null or empty text is stored as just the end token. Null document ids sort first, rows that share
an id are ordered by text hash, and duplicate rows are preserved.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    spark_partition_id,
    xxhash64,
)
from tokenizers import Tokenizer

from tallyhouse.llm import blocks
from tallyhouse.llm.blocks import TextBlock
from tallyhouse.llm.columns import sanitize_text
from tallyhouse.llm.pieces import (
    PieceEncoder,
    byte_alphabet,
    is_plain_byte_level,
    read_tokenizer,
)
from tallyhouse.llm.workers import ship_library
from tallyhouse.operators.ordering import add_running_totals
from tallyhouse.sources import files

_TOKENS_SCHEMA = (
    "doc_id bigint, shard int, offset bigint, n_tokens bigint, token_ids array<int>"
)
_SHARDS_SCHEMA = "shard int, shard_start bigint"

# Every block searches the worker's entire piece cache, so blocks are larger than usual.
_BLOCK_BYTES = 4 << 20


def write_tokens(
    docs: DataFrame,
    store_path: str,
    end_id: int,
    tokenizer_path: str | None = None,
    stripe_bytes: int = 16 << 20,
    index_stride: int = 1000,
) -> None:
    """Encode every text with the ``tokenizers`` library, append ``end_id``, and write a new store.

    The row index has an entry for every ``index_stride`` documents. Texts are sorted before
    encoding because they are smaller than their token ids; this is the only shuffle of the corpus.
    """
    spark = docs.sparkSession
    ship_library(spark)
    definition = spark.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _get_encoder(definition.value)
        shard = TaskContext.get().partitionId()
        offset = 0
        for batch in batches:
            texts = batch["text"].cast(pa.string())
            for block_slice in blocks.slices_by_size(texts, _BLOCK_BYTES):
                token_ids = _append_end_token(encoder(texts[block_slice]), end_id)
                doc_offsets = token_ids.offsets.to_numpy().astype(np.int64) + offset
                offset = doc_offsets[-1]
                columns = {
                    "doc_id": batch["doc_id"][block_slice],
                    "shard": np.full(len(token_ids), shard, np.int32),
                    "offset": doc_offsets[:-1],
                    "n_tokens": np.diff(doc_offsets),
                    "token_ids": token_ids,
                }
                yield pa.record_batch(columns)

    options = {
        "compression": "zstd",
        "orc.compression.zstd.level": 1,
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        # Rows are large, so the writer must check the stripe size more often than by default.
        "orc.rows.between.memory.checks": 1000,
        "orc.row.index.stride": index_stride,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    encoded = _sort_by_doc_id(docs).mapInArrow(encode_shard, _TOKENS_SCHEMA)
    encoded.write.options(**options).orc(f"{store_path}/tokens")
    _describe_shards(_read(spark, store_path, "tokens", _TOKENS_SCHEMA)).write.orc(
        f"{store_path}/shards"
    )


def read_tokens(
    spark: SparkSession, store_path: str, doc_ids: Iterable[int] | None = None
) -> DataFrame:
    """Read ``doc_id``, ``start``, ``n_tokens`` and ``token_ids``, optionally only for ``doc_ids``.

    ``start`` is the document's token offset in the corpus. Filters on ``doc_id`` are pushed down
    to the ORC scan.
    """
    tokens = _read(spark, store_path, "tokens", _TOKENS_SCHEMA)
    if doc_ids is not None:
        tokens = tokens.where(col("doc_id").isin(list(doc_ids)))
    # Safe to broadcast: 12 bytes per file is less than the file listing Spark already holds.
    shards = broadcast(_read(spark, store_path, "shards", _SHARDS_SCHEMA))
    start = (col("shard_start") + col("offset")).alias("start")
    return tokens.join(shards, "shard").select("doc_id", start, "n_tokens", "token_ids")


def _read(spark: SparkSession, store_path: str, table: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).orc(files.literally(f"{store_path}/{table}"))


def _sort_by_doc_id(docs: DataFrame) -> DataFrame:
    """Range-partition and sort documents by ``doc_id``, breaking ties by text hash.

    The input partition id is the last sort key, so even identical rows can span several shards.
    """
    texts = docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    keyed = texts.withColumns({"tie": xxhash64("text"), "source": spark_partition_id()})
    keys = "doc_id", "tie", "source"
    return (
        keyed.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .select("doc_id", "text")
    )


def _describe_shards(tokens: DataFrame) -> DataFrame:
    shard_stats = tokens.groupBy("shard").agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        count("*").alias("n_docs"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    totals = add_running_totals(
        shard_stats, ["shard"], "position", {"shard_end": "n_tokens"}
    )
    return totals.select(
        *shard_stats.columns, expr("shard_end - n_tokens AS shard_start")
    )


def _append_end_token(token_ids: pa.Array, end_id: int) -> pa.Array:
    offsets = token_ids.offsets.to_numpy()
    values = np.insert(token_ids.values.to_numpy(), offsets[1:], end_id)
    return blocks.to_list_array(offsets + np.arange(len(offsets)), values)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Callable[[pa.Array], pa.Array]:
    """Return a function that encodes texts as token ids, cached per worker across tasks."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if is_plain_byte_level(json.loads(definition)):
        return _build_piece_encoder(tokenizer)

    def encode_texts(texts: pa.Array) -> pa.Array:
        encodings = tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))

    return encode_texts


def _build_piece_encoder(tokenizer: Tokenizer) -> PieceEncoder:
    """Build an encoder that tokenizes each distinct piece only once.

    It produces the same token ids as encoding whole texts, several times faster.
    """
    added_tokens = {
        token.content: [i] for i, token in tokenizer.get_added_tokens_decoder().items()
    }
    byte_to_char = {byte: char for char, byte in byte_alphabet().items()}
    tokenize = tokenizer.model.tokenize

    def to_byte_level(data: bytes) -> str:
        return data.decode("latin-1").translate(byte_to_char)

    added_ids = {
        to_byte_level(token.encode()): ids for token, ids in added_tokens.items()
    }

    def encode_pieces(pieces: pa.Array) -> pa.Array:
        data, offsets = TextBlock.of(pieces)
        text = to_byte_level(data.tobytes())
        words = (text[start:end] for start, end in pairwise(offsets.tolist()))
        ids = [
            added_ids.get(word) or [token.id for token in tokenize(word)]
            for word in words
        ]
        return pa.array(ids, pa.list_(pa.int32()))

    return PieceEncoder(encode_pieces, added_tokens)
