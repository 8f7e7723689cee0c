"""Aggregates and exact distinct counts per dimension row, reusing the partitioning of a join."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count_distinct,
    lit,
    pmod,
    posexplode_outer,
    size,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.operators.joins import Lookup, fits_broadcast, join_lookups
from tallyhouse.operators.skew import (
    HotKeys,
    materialize_if_shuffled,
    deal_by,
    find_hot_keys,
    salt_count,
    estimate_partitions,
)

# Output column -> (aggregate function, input column). The function must also be able to merge its
# own partial results, as sum does.
AggregateSpecs = Mapping[str, tuple[Callable[[Column | str], Column], Column | str]]


class ShufflePlan(NamedTuple):
    """The number of ``tasks`` needed to group a table and the ``hot`` values of its key columns."""

    tasks: int
    hot: Mapping[str, HotKeys]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], row_count: int) -> ShufflePlan:
        """Plan a shuffle of ``row_count`` rows, using a single sample for all key columns."""
        num_partitions = estimate_partitions(df.sparkSession, row_count)
        return cls(num_partitions, find_hot_keys(df, keys, num_partitions, row_count))


def build_aggregates(agg_specs: AggregateSpecs) -> list[Column]:
    """Build the expressions that aggregate a group's input rows."""
    return [
        agg_func(column).alias(name) for name, (agg_func, column) in agg_specs.items()
    ]


def merge_partial_aggregates(agg_specs: AggregateSpecs) -> list[Column]:
    """Build the expressions that merge partial aggregates."""
    return [agg_func(name).alias(name) for name, (agg_func, _) in agg_specs.items()]


def join_and_aggregate(
    df: DataFrame,
    lookups: Sequence[Lookup],
    key: str,
    agg_specs: AggregateSpecs,
    distinct_cols: Mapping[str, str],
    shuffle_plan: ShufflePlan | None = None,
) -> DataFrame:
    """Join the lookups and aggregate by ``key``, a unique key of the last lookup.

    ``distinct_cols`` maps additional output columns to the columns whose distinct values they
    count. Unmatched rows form one group. A single shuffle (the last join's, if it needs one)
    co-locates most groups so that they are fully aggregated in one task; only the values of salted
    and unmatched keys are shuffled again. Pass a ``shuffle_plan`` for ``df``, or for a superset of
    it, to skip counting and sampling.
    """
    if lookups and not fits_broadcast(lookups[-1].table):
        grouped = join_lookups(df, *lookups, salt="_piece").groupBy(
            lookups[-1].on, "_piece", key
        )
    elif fits_broadcast(df):
        counts = (
            count_distinct(column).alias(name) for name, column in distinct_cols.items()
        )
        return (
            join_lookups(df, *lookups)
            .groupBy(key)
            .agg(*build_aggregates(agg_specs), *counts)
        )
    else:
        grouped = _repartition_with_salt(
            join_lookups(df, *lookups), key, shuffle_plan
        ).groupBy("_piece", key)
    is_complete = col(key).isNotNull() & (col("_piece") == 0)
    distinct_sets = (
        collect_set(column).alias(name) for name, column in distinct_cols.items()
    )
    counts = (
        coalesce(F.max(name), count_distinct(col("_values")[name])).alias(name)
        for name in distinct_cols
    )
    return (
        grouped.agg(*build_aggregates(agg_specs), *distinct_sets)
        .withColumn("_open", when(~is_complete, arrays_zip(*distinct_cols)))
        .withColumns({name: when(is_complete, size(name)) for name in distinct_cols})
        .select(
            key,
            *agg_specs,
            *distinct_cols,
            posexplode_outer("_open").alias("_place", "_values"),
        )
        .withColumns(
            {name: when(zeroifnull("_place") == 0, col(name)) for name in agg_specs}
        )
        .groupBy(key)
        .agg(*merge_partial_aggregates(agg_specs), *counts)
    )


def _repartition_with_salt(
    df: DataFrame, key: str, shuffle_plan: ShufflePlan | None
) -> DataFrame:
    """Repartition by ``key`` and a salt column ``_piece``, which is 0 unless the key is hot."""
    if shuffle_plan is None:
        df = materialize_if_shuffled(df)
        shuffle_plan = ShufflePlan.of(df, [key], df.count())
    num_partitions = shuffle_plan.tasks
    hot_keys = shuffle_plan.hot[key]
    if not hot_keys:
        return deal_by(df, num_partitions, key).withColumn("_piece", lit(0))
    num_salts = salt_count(key, hot_keys)
    salt = pmod(xxhash64(spark_partition_id(), *df.columns), num_salts) + 1
    salted = df.withColumn("_piece", when(num_salts > 1, salt).otherwise(0))
    return deal_by(salted, num_partitions, key, "_piece")
