"""Skew detection: find hot keys that have too many rows for one task."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    expr,
    lit,
    posexplode,
    when,
    xxhash64,
)

from tallyhouse.session import get_shuffle_partitions, requires_shuffle
from tallyhouse.sources.scratch import materialize

# A key is hot once it reaches this fraction of the average rows per task, so a table has at most
# twice as many hot keys as there are tasks.
_HOT_KEY_LOAD_THRESHOLD = 0.5

# Keys with fewer rows are never worth salting, however small the table.
_MIN_HOT_KEY_ROWS = 16

# Rows sampled per task for hot key detection. A key at the threshold gets about 100 sampled rows.
_SAMPLE_ROWS_PER_TASK = 200

# Salts are hash partitioned, so balancing the load takes several per task's worth of rows.
_SALTS_PER_TASK_LOAD = 8

# A task can sort or group this many narrow rows in a few hundred megabytes, without spilling.
_ROWS_PER_TASK = 2_000_000


class HotKeyStats(NamedTuple):
    """A hot key's estimated row count and the number of salts to split it across."""

    rows: int = 0
    salts: int = 1


# Maps the hash of each hot key to its stats.
HotKeys = Mapping[int, HotKeyStats]


def estimate_partitions(spark: SparkSession, size: int) -> int:
    """Return the session's shuffle partition count, increased if needed to fit ``size`` rows."""
    return max(get_shuffle_partitions(spark), math.ceil(size / _ROWS_PER_TASK))


def deal_by(rows: DataFrame, num_partitions: int, *keys: str) -> DataFrame:
    """Repartition by ``keys``. AQE may coalesce unless ``num_partitions`` exceeds the default."""
    if num_partitions > get_shuffle_partitions(rows.sparkSession):
        return rows.repartition(num_partitions, *keys)
    return rows.repartition(*keys)


def find_hot_keys(
    rows: DataFrame,
    keys: Iterable[str],
    num_partitions: int | None = None,
    size: int | None = None,
) -> dict[str, HotKeys]:
    """Find the values of each key column, including null, that would overload a single task.

    ``num_partitions`` defaults to the session's shuffle partition count. Pass the row count as
    ``size`` to avoid counting the rows.
    """
    hot_keys: dict[str, dict[int, HotKeyStats]] = {key: {} for key in keys}
    if not hot_keys:
        return hot_keys
    size = rows.count() if size is None else size
    rows_per_task = size / (num_partitions or get_shuffle_partitions(rows.sparkSession))
    if not rows_per_task:
        return hot_keys
    fraction = min(1.0, _SAMPLE_ROWS_PER_TASK / rows_per_task)
    counts = (
        rows.sample(fraction, seed=0)
        .select(posexplode(array(*map(xxhash64, hot_keys))).alias("index", "hash"))
        .groupBy("index", "hash")
        .agg(ceil(F.count("*") / fraction).alias("rows"))
        .where(
            col("rows")
            >= max(_HOT_KEY_LOAD_THRESHOLD * rows_per_task, _MIN_HOT_KEY_ROWS)
        )
    )
    for index, key_hash, count in counts.collect():
        num_salts = 2 ** math.ceil(
            math.log2(_SALTS_PER_TASK_LOAD * count / rows_per_task)
        )
        hot_keys[list(hot_keys)[index]][key_hash] = HotKeyStats(count, num_salts)
    return hot_keys


def salt_count(key: str, hot: HotKeys) -> Column:
    """Return the number of salts for each row's key, which is 1 unless the key is hot."""
    hashes_by_salt_count = defaultdict(list)
    num_salts = lit(1)
    for key_hash, stats in hot.items():
        hashes_by_salt_count[stats.salts].append(f"{key_hash}L")
    for count, hashes in hashes_by_salt_count.items():
        num_salts = when(
            expr(f"xxhash64(`{key}`) IN ({','.join(hashes)})"), count
        ).otherwise(num_salts)
    return num_salts


def materialize_if_shuffled(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` if its plan needs a shuffle, so hot key detection does not repeat it."""
    return materialize(rows) if requires_shuffle(rows) else rows
