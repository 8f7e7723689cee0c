"""Skew-aware joins for tables dominated by one key, such as a walk-in customer."""

from __future__ import annotations

import re
from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    last,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from tallyhouse.operators.shaping import unused_column_name
from tallyhouse.operators.skew import (
    HotKeyStats,
    HotKeys,
    materialize_if_shuffled,
    find_hot_keys,
    salt_count,
    estimate_partitions,
)
from tallyhouse.session import (
    get_broadcast_threshold,
    estimate_size_bytes,
    run_in_parallel,
    get_shuffle_partitions,
    requires_shuffle,
)

# Maximum stored lookup size per task for using a shuffle hash join.
_HASHED_BYTES_PER_TASK = 8 << 20


class Lookup(NamedTuple):
    """A lookup table and its join key, which must have the same name and type on both sides.

    Hot key detection is skipped when ``hot`` is provided.
    """

    table: DataFrame
    on: str
    hot: HotKeys | None = None

    @classmethod
    def unique(cls, table: DataFrame, on: str) -> Lookup:
        """Create a lookup for a table with one row per key."""
        return cls(table, on, {})

    def with_hot_keys(self) -> Lookup:
        """Return the lookup with its hot keys detected, for reuse across joins."""
        if self.hot is not None or fits_broadcast(self.table):
            return self._replace(hot=self.hot or {})
        table = materialize_if_shuffled(self.table)
        hot_keys = (
            {} if fits_broadcast(table) else find_hot_keys(table, [self.on])[self.on]
        )
        return Lookup(table, self.on, hot_keys)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within Spark's broadcast threshold."""
    return estimate_size_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def join_lookups(
    df: DataFrame, *lookups: Lookup, even_rows: bool = False, salt: str | None = None
) -> DataFrame:
    """Left-join each lookup to ``df``, handling skew without changing the result.

    Spark broadcasts the lookups that are small enough. The rest use a shuffle join, with hot keys
    on either side salted in proportion to their row counts. Set ``even_rows`` to skip hot key
    detection when ``df`` is known not to be skewed, such as when it is aggregated by key.

    ``salt`` names a salt column to add, which is 0 unless the last join salted the row's key.
    Grouping by that key and the salt then needs no further shuffle.
    """
    lookups = run_in_parallel(df.sparkSession, Lookup.with_hot_keys, lookups)
    large_flags = [not fits_broadcast(lookup.table) for lookup in lookups]
    keys_to_sample = [
        lookup.on
        for lookup, is_large in zip(lookups, large_flags)
        if is_large and not even_rows
    ]
    df = materialize_if_shuffled(df) if keys_to_sample else df
    row_count = df.count() if keys_to_sample else 0
    num_partitions = estimate_partitions(df.sparkSession, row_count)
    left_hot_keys = defaultdict(
        dict, find_hot_keys(df, keys_to_sample, num_partitions, row_count)
    )
    salt_col = salt or unused_column_name(df, "_salt")
    for (table, on, right_hot_keys), is_large in zip(lookups, large_flags):
        table = table.where(table[on].isNotNull())
        df = df.drop(salt_col)
        if is_large:
            df = _salted_join(
                df,
                table,
                on,
                salt_col,
                left_hot_keys[on],
                right_hot_keys,
                num_partitions,
            )
            # Keys that are hot in the lookup are also hot in the join output.
            left_hot_keys[on] = {**right_hot_keys, **left_hot_keys[on]}
        else:
            df = df.join(table, on, "left").withColumn(salt_col, lit(0))
    return df if salt else df.drop(salt_col)


def _shuffle_join(
    left: DataFrame, right: DataFrame, keys: list[str], num_partitions: int
) -> DataFrame:
    """Left-join in ``num_partitions`` partitions, using a hash join (no sort) if ``right`` fits."""
    # Only a materialized lookup has a known size; otherwise Spark picks the strategy at runtime.
    if estimate_size_bytes(
        right
    ) <= num_partitions * _HASHED_BYTES_PER_TASK and not requires_shuffle(right):
        right = right.hint("shuffle_hash")
    if num_partitions > get_shuffle_partitions(left.sparkSession):
        left = left.repartition(num_partitions, *keys)
    return left.join(right, keys, "left")


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    on: str,
    salt: str,
    left_hot_keys: HotKeys,
    right_hot_keys: HotKeys,
    num_partitions: int,
) -> DataFrame:
    """Left-join, salting each hot key on its larger side and replicating the other per salt."""
    if (
        left.schema[on].dataType.simpleString()
        != right.schema[on].dataType.simpleString()
    ):
        raise TypeError(f"Both sides of the join must hold {on} in the same type.")
    left_salted_keys = {
        key: stats
        for key, stats in left_hot_keys.items()
        if stats >= right_hot_keys.get(key, HotKeyStats())
    }
    right_salted_keys = {
        key: stats
        for key, stats in right_hot_keys.items()
        if key not in left_salted_keys
    }
    if not left_salted_keys and not right_salted_keys:
        return _shuffle_join(left, right, [on], num_partitions).withColumn(salt, lit(0))
    left_salts = salt_count(on, left_salted_keys)
    right_salts = when(col(on).isNull(), 1).otherwise(salt_count(on, right_salted_keys))
    matched_col = unused_column_name(left, "_matched")

    def add_salt(df: DataFrame, num_salts: Column, num_replicas: Column) -> DataFrame:
        row_salt = when(num_salts > 1, pmod(_row_hash(df), num_salts) + 1).otherwise(0)
        salt_values = when(num_replicas > 1, sequence(lit(1), num_replicas)).otherwise(
            array(salt)
        )
        return df.withColumn(salt, row_salt).withColumn(salt, explode(salt_values))

    salted_right = add_salt(right, right_salts, left_salts).withColumn(
        matched_col, lit(True)
    )
    joined = _shuffle_join(
        add_salt(left, left_salts, right_salts),
        salted_right,
        [on, salt],
        num_partitions,
    )
    # A replicated left row is known to have matches, so drop its unmatched copies for unused salts.
    return joined.where(col(matched_col).isNotNull() | (right_salts == 1)).drop(
        matched_col
    )


def _row_hash(df: DataFrame) -> Column:
    """Return a row hash that, unlike a random number, is stable across task retries.

    The input partition id is included so that identical rows in different partitions differ.
    """
    hashable_cols = (
        name for name, dtype in df.dtypes if not re.search("map<|variant", dtype)
    )
    return F.hash(
        spark_partition_id(),
        *(f"`{name.replace('`', '``')}`" for name in hashable_cols),
    )


def semi_join(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Return rows whose key occurs in ``right``, using a skew-aware semi join."""
    return _filter_by_keys(left, right.select(on), on, "semi")


def anti_join(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Return rows whose key is null or absent from ``right``, using a skew-aware anti join."""
    return _filter_by_keys(left, right.select(on), on, "anti")


def _filter_by_keys(df: DataFrame, keys_df: DataFrame, on: str, how: str) -> DataFrame:
    if fits_broadcast(keys_df):
        return df.join(keys_df, on, how).select(*df.columns)
    key_lookup = Lookup.unique(keys_df.distinct().withColumn("_found", lit(True)), on)
    condition = col("_found").isNotNull() == (how == "semi")
    return join_lookups(df, key_lookup).where(condition).select(*df.columns)


def as_of_join(df: DataFrame, versions: DataFrame, on: str, date_col: str) -> DataFrame:
    """Join each row to the latest version of its key that started on or before the row's date.

    Both sides must contain ``on`` and ``date_col``. They are unioned and forward-filled per key,
    which avoids a range join. Reduce each side to one row per key and date first, so that window
    partition size is bounded by the number of dates, even for hot keys.
    """
    value_cols = [name for name in versions.columns if name not in (on, date_col)]
    changes = versions.dropna(subset=[on, date_col]).select(
        on, date_col, struct(*value_cols).alias("_change")
    )
    running_window = (
        Window.partitionBy(on)
        .orderBy(date_col, col("_change").isNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.unionByName(changes, allowMissingColumns=True)
        .withColumn("_version", last("_change", ignorenulls=True).over(running_window))
        .where(col("_change").isNull())
        .select(*df.columns, "_version.*")
    )
