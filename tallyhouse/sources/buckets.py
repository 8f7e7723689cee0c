"""Tables bucketed by a join key, so that joins on that key shuffle only the other side.

A hot key would skew its bucket, so its rows are stored separately, where they can be read by as
many tasks as needed. There are few hot keys, so the data joined to them can be broadcast.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tallyhouse.operators.joins import Lookup, fits_broadcast, join_lookups
from tallyhouse.operators.skew import (
    HotKeyStats,
    HotKeys,
    materialize_if_shuffled,
    find_hot_keys,
    salt_count,
)
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources import files
from tallyhouse.sources.schemas import Schema, to_ddl, quote_sql_literal

_ROWS_PER_BUCKET = 4_000_000


class Bucketed(NamedTuple):
    """A table split into bucketed rows (``ordinary``) and the rows of ``hot`` keys (``apart``)."""

    ordinary: DataFrame
    apart: DataFrame
    key: str
    buckets: int
    hot: HotKeys

    def rows(self) -> DataFrame:
        """Return all rows, including those of hot keys."""
        return self.ordinary.union(self.apart)

    def matching(self, keys_df: DataFrame, how: str = "semi") -> Bucketed:
        """Filter to rows whose key is in ``keys_df`` (``semi`` join) or is not (``anti`` join)."""
        bucket_keys_df = hot_keys_df = keys_df.select(self.key)
        if not fits_broadcast(bucket_keys_df):
            hot_keys_df = broadcast(
                bucket_keys_df.where(_is_hot_key(self.key, self.hot)).distinct()
            )
            bucket_keys_df = bucket_keys_df.distinct().repartition(
                self.buckets, self.key
            )
        return self._replace(
            ordinary=self.ordinary.join(bucket_keys_df, self.key, how),
            apart=self.apart.join(hot_keys_df, self.key, how),
        )

    def look_up(self, df: DataFrame) -> DataFrame:
        """Left-join this table to ``df``. Only its hot-key rows are shuffled or broadcast."""
        df = materialize_if_shuffled(df)
        hot_keys = {**self.hot, **find_hot_keys(df, [self.key], self.buckets)[self.key]}
        is_hot = _is_hot_key(self.key, hot_keys)
        partitioned_df = df.where(~is_hot).repartition(self.buckets, self.key)
        joined_df = partitioned_df.join(self.ordinary, self.key, "left")
        if not hot_keys:
            return joined_df
        hot_lookup = Lookup(self.rows().where(is_hot), self.key, self.hot)
        return joined_df.unionByName(join_lookups(df.where(is_hot), hot_lookup))


def write_bucketed(df: DataFrame, folder: str, key: str) -> None:
    """Write a DataFrame to a new folder, with one file per bucket, sorted by the key."""
    spark = df.sparkSession
    df = materialize_if_shuffled(df)
    num_buckets, hot_keys = 1, {}
    if not fits_broadcast(df):
        parallelism = min(
            get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
        )
        max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        num_buckets = min(max(parallelism, df.count() // _ROWS_PER_BUCKET), max_buckets)
        hot_keys = find_hot_keys(df, [key], num_buckets)[key]
    with _temporary_table_name(spark) as table_name:
        writer = (
            df.where(~_is_hot_key(key, hot_keys)).repartition(num_buckets, key).write
        )
        writer = writer.option("compression", files.COMPRESSION)
        path = files.qualify_path(spark, f"{folder}/ordinary")
        writer.bucketBy(num_buckets, key).sortBy(key).saveAsTable(
            table_name, "parquet", path=path
        )
    if hot_keys:
        files.write_parquet(df.where(_is_hot_key(key, hot_keys)), f"{folder}/apart")
    layout = {"key": key, "buckets": num_buckets, "hot": list(hot_keys.items())}
    files.write_bytes(spark, f"{folder}/layout.json", json.dumps(layout).encode())
    files.mark_committed(spark, folder)


def read_bucketed(spark: SparkSession, schema: Schema, folder: str) -> Bucketed:
    """Read the output of :func:`write_bucketed`. ``schema`` may omit any column except the key."""
    layout = json.loads(files.read_text(spark, f"{folder}/layout.json"))
    key = layout["key"]
    num_buckets = layout["buckets"]
    hot_keys = {value: HotKeyStats(*stats) for value, stats in layout["hot"]}
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({to_ddl(schema)}) USING parquet "
            f"CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {num_buckets} BUCKETS "
            f"LOCATION {quote_sql_literal(files.qualify_path(spark, f'{folder}/ordinary'))}"
        )
        bucketed_df = spark.table(table_name)
    hot_df = (
        files.read_parquet(spark, schema, f"{folder}/apart")
        if hot_keys
        else bucketed_df.limit(0)
    )
    return Bucketed(bucketed_df, hot_df, key, num_buckets, hot_keys)


def _is_hot_key(key: str, hot_keys: HotKeys) -> Column:
    return salt_count(key, hot_keys) > 1


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark supports bucketing only through its catalog. Dropping an external table keeps its files.
    """
    table_name = f"spark_catalog.default.tallyhouse_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
