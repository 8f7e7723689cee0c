"""Deduplication, end-dating and upserts for tables with multiple records per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    desc_nulls_last,
    lead,
    spark_partition_id,
    struct,
    when,
)

from tallyhouse.operators.joins import semi_join, anti_join
from tallyhouse.operators.ordering import top_n_per_group

# Maximum number of buckets that a key's same-day versions are split into.
_GROUPS_PER_DAY = 1024


def last_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each group's last row by ``order_by``. Null keys form a group; nulls sort lowest."""
    descending = [desc_nulls_last(name) for name in order_by]
    return top_n_per_group(df, group_cols, descending, 1, "_place").drop("_place")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Drop rows with a null key and deduplicate to the latest row per key by ``order_by``.

    Include enough columns in ``order_by`` to break all ties, or the result depends on input order.
    """
    return last_per_group(df.dropna(subset=list(keys)), keys, order_by)


def derive_validity(
    df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Set ``end_col`` to the day before the key's next version starts, or null if there is none.

    Two window passes avoid sorting all of a key's versions in one task. The first runs over small
    same-day buckets, where every version but the last is superseded that day. Only each bucket's
    last version enters the per-key window, whose size is therefore bounded by the date range.
    """
    order_by = [start_col, *tie_breakers, "_group"]
    versions = df.withColumns(
        {
            "_day": col(start_col).cast("date"),
            "_group": spark_partition_id() % _GROUPS_PER_DAY,
        }
    )
    # Superseded versions store their bucket in ``_aside``, keeping them out of the per-key window.
    bucket_window = Window.partitionBy(*keys, "_day", "_group").orderBy(*order_by)
    versions = versions.withColumn(
        "_aside", lead(struct("_day", "_group")).over(bucket_window)
    )
    lead_date = lead("_day").over(
        Window.partitionBy(*keys, "_aside").orderBy(*order_by)
    )
    next_start_date = when(col("_aside").isNull(), lead_date).otherwise(col("_day"))
    return versions.withColumn(end_col, date_sub(next_start_date, 1)).drop(
        "_day", "_group", "_aside"
    )


def current_rows(df: DataFrame, end_col: str) -> DataFrame:
    """Return the current versions, whose end date is null."""
    return df.where(col(end_col).isNull())


def upsert_by_key(
    target: DataFrame, changes: DataFrame, key: str, batch_col: str
) -> DataFrame:
    """Upsert batches of changes, where each batch replaces all earlier rows for its keys.

    ``changes`` has the columns of ``target`` plus an increasing batch number in ``batch_col``. Rows
    with a null key are always appended and never replaced.
    """
    latest_changes = last_batch_per_key(changes, key, batch_col).select(*target.columns)
    return anti_join(target, changes, key).union(latest_changes)


def last_batch_per_key(changes: DataFrame, key: str, batch_col: str) -> DataFrame:
    """Return each key's rows from the latest batch containing it, plus all rows with a null key."""
    grouped = changes.groupBy(key, when(col(key).isNull(), col(batch_col)))
    version = struct(key, batch_col).alias("_version")
    latest_versions = grouped.agg(F.max(batch_col).alias(batch_col)).select(version)
    return semi_join(changes.select("*", version), latest_versions, "_version").drop(
        "_version"
    )
