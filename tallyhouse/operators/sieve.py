"""Bloom-style prefiltering of a large table by key, without shuffling it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    getbit,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tallyhouse.operators.joins import fits_broadcast, semi_join
from tallyhouse.sources.scratch import materialize

# Maximum number of 64-bit words in the bitmap, regardless of the number of keys.
_WORDS = 1 << 19


def prefilter_by_keys(rows: DataFrame, keys_df: DataFrame, on: str) -> DataFrame:
    """Filter ``rows`` to the keys in ``keys_df`` without shuffling it, allowing false positives.

    Key sets too large to broadcast are hashed into a bitmap of bounded size, with a false positive
    rate of about 3% per million keys. Rows with the same key are kept or dropped together. The key
    must have the same type on both sides.
    """
    keys_df = keys_df.select(on)
    if fits_broadcast(keys_df):
        return semi_join(rows, keys_df, on)
    bit_position = pmod(xxhash64(on), lit(64 * _WORDS)).cast("int")
    word_index = shiftright(bit_position, 6)
    bit_offset = bit_position % 64
    mask = call_function("shiftleft", lit(1).cast("bigint"), bit_offset)
    bitmap = materialize(
        keys_df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    joined = rows.withColumn("_word", word_index).join(broadcast(bitmap), "_word")
    return joined.where(getbit("_bits", bit_offset) == 1).select(*rows.columns)
