"""Global row numbers and running totals without a single-partition sort."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    spark_partition_id,
    when,
)

from tallyhouse.functions.arithmetic import int_div
from tallyhouse.operators.joins import Lookup, fits_broadcast, join_lookups
from tallyhouse.operators.skew import find_hot_keys
from tallyhouse.sources.scratch import materialize

SortOrder = Sequence[Column | str]

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_BITS = 33

_RANGE_COLUMN = "_range"
_OFFSET_COLUMN = "_offset"


def offset_in_partition() -> Column:
    """Return the row's zero-based index within its partition."""
    return monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1)


def _materialize_sorted_ranges(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Sort into range partitions and materialize them so that later steps see the same boundaries.

    Ties are broken by input partition id, which lets a large group of equal rows span ranges.
    """
    sorted_df = df.withColumn(_RANGE_COLUMN, spark_partition_id()).orderBy(
        *order_by, _RANGE_COLUMN
    )
    return materialize(
        sorted_df.withColumns(
            {_RANGE_COLUMN: spark_partition_id(), _OFFSET_COLUMN: offset_in_partition()}
        )
    )


def _sum_preceding_ranges(range_totals: Mapping[int, int]) -> Column:
    """Sum ``range_totals`` over all ranges that precede the row's range."""
    subtotals = (
        range_totals.get(index, 0) for index in range(max(range_totals, default=0))
    )
    prefix_sums = ",".join(f"{offset}L" for offset in accumulate(subtotals, initial=0))
    return get(expr(f"array({prefix_sums})"), col(_RANGE_COLUMN))


def add_running_totals(
    df: DataFrame, order_by: SortOrder, row_number_col: str, sum_cols: Mapping[str, str]
) -> DataFrame:
    """Add a 1-based global row number and running sums of integer columns.

    ``sum_cols`` maps each output column to the column it sums, up to and including the current row.
    Ranges are summed in parallel; only one subtotal per range is collected, to offset later ranges.
    """
    ranges = _materialize_sorted_ranges(df, order_by)
    amounts = {name: coalesce(source, lit(0)) for name, source in sum_cols.items()}
    subtotals = (
        ranges.groupBy(_RANGE_COLUMN)
        .agg(
            count("*").alias(row_number_col),
            *(F.sum(a).alias(name) for name, a in amounts.items()),
        )
        .collect()
    )
    running_window = (
        Window.partitionBy(_RANGE_COLUMN)
        .orderBy(_OFFSET_COLUMN)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_totals = {row_number_col: col(_OFFSET_COLUMN) + 1}
    local_totals |= {
        name: F.sum(amount).over(running_window) for name, amount in amounts.items()
    }
    global_totals = {
        name: _sum_preceding_ranges(
            {row[_RANGE_COLUMN]: row[name] for row in subtotals}
        )
        + value
        for name, value in local_totals.items()
    }
    return ranges.withColumns(global_totals).drop(_RANGE_COLUMN, _OFFSET_COLUMN)


def surrogate_key(
    df: DataFrame, order_by: SortOrder, key_col: str, after: int = 0
) -> DataFrame:
    """Prepend a gapless surrogate key ``key_col``, starting at ``after`` + 1."""
    numbered = add_running_totals(df, order_by, key_col, {})
    return numbered.select((col(key_col) + after).alias(key_col), *df.columns)


def add_row_number_per_group(
    df: DataFrame, group_col: str, order_by: SortOrder, output_col: str
) -> DataFrame:
    """Add a 1-based row number within groups of any size. ``group_col`` must not contain nulls."""
    if fits_broadcast(df) or not find_hot_keys(df, [group_col])[group_col]:
        row_number = F.row_number().over(
            Window.partitionBy(group_col).orderBy(*order_by)
        )
        return df.withColumn(output_col, row_number.cast("bigint"))
    numbered = surrogate_key(df, [group_col, *order_by], output_col)
    group_offsets = numbered.groupBy(group_col).agg(
        (F.min(output_col) - 1).alias(_OFFSET_COLUMN)
    )
    joined = join_lookups(numbered, Lookup.unique(group_offsets, group_col))
    return joined.select(
        *df.columns, (col(output_col) - col(_OFFSET_COLUMN)).alias(output_col)
    )


def top_n(
    df: DataFrame, order_by: SortOrder, n: int, rank_col: str | None = None
) -> DataFrame:
    """Return the top ``n`` rows, optionally prepending their row number as ``rank_col``.

    Each task emits only its local top ``n``.
    """
    top_rows = df.orderBy(*order_by).limit(n)
    if rank_col is None:
        return top_rows
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*"
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their row number as ``rank_col``.

    Spark also applies the limit before the shuffle, so a hot group shuffles ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= n)


def add_quantile_scores(
    df: DataFrame, metrics: Mapping[str, Column], max_score: int
) -> DataFrame:
    """Add a quantile score from 1 to ``max_score`` for each non-null integer metric.

    Scores are based on the exact fraction of rows with a lower value, so ties get the same score.
    Only the lower bound of each score is collected; scoring is then a projection.
    """
    df = materialize(df)
    row_count = df.count()
    histogram = (
        df.select(posexplode(array(*metrics.values())).alias("index", "merit"))
        .groupBy("index", "merit")
        .count()
    )
    # All metrics share one running count, so subtract ``row_count`` for each preceding metric.
    rows_below = col("so_far") - col("count") - col("index").cast("bigint") * row_count
    thresholds = (
        add_running_totals(
            histogram, ["index", "merit"], "position", {"so_far": "count"}
        )
        .groupBy(
            "index",
            (int_div(rows_below * max_score, lit(row_count)) + 1).alias("score"),
        )
        .agg(F.min("merit").alias("merit"))
        .collect()
    )
    scores = dict.fromkeys(metrics, lit(1))
    for index, score, lower_bound in sorted(thresholds):
        name = list(metrics)[index]
        scores[name] = when(metrics[name] >= lower_bound, score).otherwise(scores[name])
    return df.withColumns(scores)
