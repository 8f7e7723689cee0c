"""Generic data quality checks. Each returns its violations, so an empty result means it passed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from functools import reduce
from operator import mul, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    nullifzero,
    rtrim,
    trim,
    try_multiply,
    when,
)

from tallyhouse.functions.dates import is_recent
from tallyhouse.functions.text import match_key
from tallyhouse.operators.joins import Lookup, join_lookups, anti_join
from tallyhouse.operators.shaping import union_all
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.scratch import materialize

# Plausible range for yyyymmdd dates, and the earliest plausible birth date.
EARLIEST_INT_DATE = 19000101
LATEST_INT_DATE = 20500101
EARLIEST_BIRTH_DATE = date(1924, 1, 1)

_KEY_COLUMN = "_key"


def check_primary_key(
    df: DataFrame, keys: Sequence[str], allow_null: bool = False
) -> DataFrame:
    """Return duplicate keys and, unless ``allow_null``, keys with nulls, with their ``row_count``."""
    conditions = [col("row_count") > 1] + [
        col(key).isNull() for key in keys if not allow_null
    ]
    return (
        df.groupBy(*keys)
        .agg(count("*").alias("row_count"))
        .where(reduce(or_, conditions))
    )


def check_whitespace(
    df: DataFrame, columns: Sequence[str], allow_trailing: bool = False
) -> DataFrame:
    """Return ``column_name`` and ``column_value`` for values with leading or trailing spaces."""
    value = col("column_value")
    checked_value = rtrim(value) if allow_trailing else value
    unpivoted = df.unpivot([], list(columns), "column_name", "column_value")
    return unpivoted.where(checked_value != trim(value))


def check_non_negative(df: DataFrame, column: str) -> DataFrame:
    """Return rows where ``column`` is negative or null."""
    return df.where(col(column).isNull() | (col(column) < 0))


def check_interval(df: DataFrame, start_column: str, end_column: str) -> DataFrame:
    """Return rows whose interval ends before it starts."""
    return check_date_order(df, start_column, [end_column])


def check_date_order(
    df: DataFrame, first_column: str, later_columns: Sequence[str]
) -> DataFrame:
    """Return rows where the date in ``first_column`` is after any date in ``later_columns``."""
    return df.where(col(first_column) > reduce(least, map(col, later_columns)))


def check_int_date(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    earliest: int = EARLIEST_INT_DATE,
    latest: int = LATEST_INT_DATE,
) -> DataFrame:
    """Return each out-of-range ``yyyymmdd`` value with the ``keep`` columns from its row.

    The sources use 0 as a sentinel for a missing date, so a ``bad_value`` of 0 is reported as null.
    """
    value = col("bad_value")
    return (
        df.where(
            reduce(or_, (~col(name).between(earliest, latest) for name in columns))
        )
        .unpivot(list(keep), list(columns), "column_name", "bad_value")
        .where(~value.between(earliest, latest))
        .select("column_name", *keep, nullifzero(value).alias("bad_value"))
    )


def check_date_range(
    df: DataFrame, column: str, earliest: date, as_of: datetime, min_years: int
) -> DataFrame:
    """Return distinct rows dated before ``earliest`` or less than ``min_years`` before ``as_of``."""
    value = col(column)
    return df.where(
        (value < lit(earliest)) | is_recent(value, as_of, min_years)
    ).distinct()


def check_amounts(df: DataFrame, amount: str, quantity: str, price: str) -> DataFrame:
    """Return distinct invalid combinations of amount, quantity and price.

    All three must be non-null and positive, and the amount must equal quantity times price.
    """
    expected_amount = try_multiply(col(quantity).cast("bigint"), col(price))
    is_valid = (col(quantity) > 0) & (col(price) > 0) & (col(amount) == expected_amount)
    columns = (amount, quantity, price)
    return (
        df.where(~is_valid.eqNullSafe(True))
        .select(*columns)
        .distinct()
        .orderBy(*columns)
    )


def check_key_match(
    df: DataFrame,
    key: str,
    parent_df: DataFrame,
    parent_key: str,
    null_aware: bool = True,
) -> DataFrame:
    """Return rows whose string key is not in ``parent_df``, ignoring case and trailing spaces.

    With ``null_aware``, no rows are reported if any parent key is null, as with SQL ``NOT IN``.
    """
    keyed = df.dropna(subset=[key]).withColumn(_KEY_COLUMN, match_key(key))
    unmatched = anti_join(
        keyed, parent_df.select(match_key(parent_key).alias(_KEY_COLUMN)), _KEY_COLUMN
    )
    if null_aware:
        unmatched = unmatched.where(~parent_df.where(col(parent_key).isNull()).exists())
    return unmatched.drop(_KEY_COLUMN)


def check_join_fanout(
    df: DataFrame, key: str, lookups: Sequence[tuple[DataFrame, str]]
) -> DataFrame:
    """Return rows that would fan out in left joins to the lookups, with the resulting ``row_count``.

    Each lookup is paired with the name of its string join key. Matches are counted without
    producing the duplicate rows.
    """
    count_columns = [f"_matches_{index}" for index in range(len(lookups))]
    count_lookups = [
        Lookup.unique(
            lookup_df.groupBy(match_key(lookup_key)).count().toDF(_KEY_COLUMN, name),
            _KEY_COLUMN,
        )
        for (lookup_df, lookup_key), name in zip(lookups, count_columns)
    ]
    row_count = reduce(mul, (coalesce(name, lit(1)) for name in count_columns))
    return (
        join_lookups(df.withColumn(_KEY_COLUMN, match_key(key)), *count_lookups)
        .select(*df.columns, row_count.alias("row_count"))
        .where(col("row_count") > 1)
    )


def audit_join_keys(
    left: DataFrame, left_key: str, right: DataFrame, right_key: str
) -> DataFrame:
    """Return join keys that are null, are missing from one side, or would fan out the left rows.

    Keys are compared as strings, ignoring case and trailing spaces. Rows are counted, not joined.
    """
    key_dfs = (
        df.select(
            match_key(col(key).cast("string")).alias("key_value"),
            lit(side).alias("side"),
        )
        for side, df, key in (("left", left, left_key), ("right", right, right_key))
    )
    counts = (
        count_if(col("side") == side).alias(f"{side}_rows")
        for side in ("left", "right")
    )
    finding = (
        when(col("key_value").isNull(), "null_key")
        .when(col("right_rows") == 0, "left_only")
        .when(col("left_rows") == 0, "right_only")
        .when(col("right_rows") > 1, "multiplied")
    )
    return (
        union_all(key_dfs)
        .groupBy("key_value")
        .agg(*counts)
        .select("key_value", finding.alias("finding"), "left_rows", "right_rows")
        .dropna(subset=["finding"])
    )


def lacks(key: str) -> Column:
    """Return the :func:`find_orphans` flag for rows with no dimension match on ``key``."""
    return col(f"_lacks_{key}")


def find_orphans(
    fact: DataFrame, dimensions: Mapping[str, DataFrame], trust_keys: bool = False
) -> DataFrame:
    """Materialize fact rows that are missing a dimension match, with flags for :func:`lacks`.

    ``dimensions`` maps each unique key column to its dimension. Only distinct fact keys are joined
    to the dimensions, so the fact table is not shuffled unless many keys are unmatched.
    ``trust_keys`` checks only for nulls; use it for keys just looked up from the dimensions.
    """

    def build_orphan_lookup(key: str) -> Lookup:
        orphan_keys = (
            fact.select(key).distinct().join(dimensions[key], key, "left_anti")
        )
        return Lookup.unique(
            materialize(orphan_keys.withColumn(f"_lacks_{key}", lit(True))), key
        )

    flags = {f"_lacks_{key}": col(key).isNull() for key in dimensions}
    if not trust_keys:
        fact = join_lookups(
            fact, *run_in_parallel(fact.sparkSession, build_orphan_lookup, dimensions)
        )
        flags = {name: coalesce(name, is_null) for name, is_null in flags.items()}
    return materialize(
        fact.withColumns(flags).where(reduce(or_, map(lacks, dimensions)))
    )


def check_foreign_keys(
    fact: DataFrame, dimensions: Mapping[str, DataFrame], trust_keys: bool = False
) -> DataFrame:
    """Return the rows from :func:`find_orphans` with attributes from any matching dimensions."""
    attributes = [
        name for key, df in dimensions.items() for name in df.columns if name != key
    ]
    lookups = [Lookup.unique(df, key) for key, df in dimensions.items()]
    enriched = join_lookups(find_orphans(fact, dimensions, trust_keys), *lookups)
    return enriched.select(*fact.columns, *attributes)
