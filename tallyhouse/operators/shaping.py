"""Narrow transformations that reshape a DataFrame without a shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    least,
    length,
    lit,
    raise_error,
    sequence,
    substr,
    trim,
    when,
)

from tallyhouse.functions.dates import timestamp_ntz_literal
from tallyhouse.sources.schemas import LOAD_TIMESTAMP_COLUMN, Schema

_REPEAT_CHUNK_SIZE = 10_000


def conform_schema(
    df: DataFrame, schema: Schema, max_length: int | None = None
) -> DataFrame:
    """Select the schema's columns by name, in schema order, and cast them to the declared types.

    If ``max_length`` is set, longer strings fail the job instead of being stored.
    """

    def conform_column(name: str, data_type: str) -> Column:
        value = col(name).cast(data_type)
        if data_type == "string" and max_length is not None:
            error = raise_error(lit(f"{name} holds more than {max_length} characters"))
            value = when(length(value) > max_length, error).otherwise(value)
        return value.alias(name)

    return df.select(
        *(conform_column(name, data_type) for name, data_type in schema.items())
    )


def add_load_timestamp(df: DataFrame, loaded_at: datetime) -> DataFrame:
    """Add the load timestamp to every row."""
    return df.withColumn(LOAD_TIMESTAMP_COLUMN, timestamp_ntz_literal(loaded_at))


def trim_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Trim leading and trailing spaces. Tabs and non-breaking spaces are preserved."""
    return df.withColumns({name: trim(name) for name in columns})


def split_composite_key(
    df: DataFrame, key_col: str, parts: Mapping[str, tuple[int, int | None]]
) -> DataFrame:
    """Split a fixed-width composite key into columns.

    ``parts`` maps each output column to its 1-based, inclusive start and end positions. An end of
    ``None`` means the rest of the string. An output column may overwrite the key column.
    """
    return df.withColumns(
        {
            name: substr(
                key_col, lit(start), None if end is None else lit(end - start + 1)
            )
            for name, (start, end) in parts.items()
        }
    )


def repeat_rows(df: DataFrame, times: Column, index_col: str) -> DataFrame:
    """Repeat each row ``times`` times (at least 1), numbering the copies from 1 in ``index_col``.

    The sequence is generated in chunks so that a large count never builds one oversized array.
    """
    chunk_start = col(index_col)
    chunks = df.withColumn(
        index_col, explode(sequence(lit(1), times, lit(_REPEAT_CHUNK_SIZE)))
    )
    chunk_end = least(chunk_start + (_REPEAT_CHUNK_SIZE - 1), times)
    return chunks.withColumn(index_col, explode(sequence(chunk_start, chunk_end)))


def unused_column_name(df: DataFrame, name: str = "_result") -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by name. All must have the same column names."""
    return reduce(DataFrame.unionByName, dfs)


def union_labelled(label_col: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the tables, prepending each row's source table name as ``label_col``."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in tables.items()
    )
