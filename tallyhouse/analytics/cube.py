"""OLAP cube of dashboard totals over a few dimensions, with exact distinct counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    col,
    collect_set,
    count,
    explode,
    lit,
    sequence,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.operators.joins import Lookup, join_lookups
from tallyhouse.operators.ordering import surrogate_key
from tallyhouse.operators.skew import estimate_partitions
from tallyhouse.plans.star import StarSchema
from tallyhouse.sources.scratch import materialize

CUBE_DIMENSIONS = ("order_year", "country", "product_categories")
GROUPING_ID_COLUMN = "rolled_up"

# Spark estimates a lookup table's size from its files, so many small files inflate the estimate.
_CELLS_PER_FILE = 100_000


def _expand_grouping_sets(df: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Replicate each row per grouping set, setting the rolled-up dimensions to null."""
    masked_dims = {
        dim: when(bit_get(GROUPING_ID_COLUMN, lit(bit)) == 0, col(dim))
        for bit, dim in enumerate(reversed(dims))
    }
    grouping_ids = sequence(lit(0), lit(2 ** len(dims) - 1))
    return df.withColumn(GROUPING_ID_COLUMN, explode(grouping_ids)).withColumns(
        masked_dims
    )


def _count_distinct_per_cell(
    order_lines: DataFrame,
    cells: DataFrame,
    dims: Sequence[str],
    value_col: str,
    output_col: str,
    num_partitions: int,
) -> DataFrame:
    """Count the distinct values of ``value_col`` in every cube cell.

    The built-in cube would shuffle each order line once per grouping set. Instead, each value is
    first reduced to the ids of the finest-grain ``cells`` it occurs in, a set bounded by the cube
    size even for a hot key. Values with the same set are counted together, and only those groups
    are expanded to grouping sets. Expansion happens after repartitioning into ``num_partitions``
    partitions, so the replicated rows are never shuffled.
    """
    value_groups = (
        order_lines.dropna(subset=[value_col])
        .groupBy(value_col)
        .agg(sort_array(collect_set("cell")).alias("cells"))
        .groupBy("cells")
        .agg(F.min(value_col).alias("group"), count("*").alias("members"))
        .repartition(num_partitions, "group")
        .select("group", "members", explode("cells").alias("cell"))
    )
    groups_with_dims = join_lookups(
        value_groups, Lookup.unique(cells.select("cell", *dims), "cell")
    )
    expanded_groups = _expand_grouping_sets(
        groups_with_dims.drop("cell"), dims
    ).distinct()
    return expanded_groups.groupBy(GROUPING_ID_COLUMN, *dims).agg(
        F.sum("members").alias(output_col)
    )


def sales_cube(star: StarSchema, dims: Sequence[str] = CUBE_DIMENSIONS) -> DataFrame:
    """Aggregate sales, units, orders and customers by ``dims``, including all subtotals.

    ``rolled_up`` is the grouping id: one bit per dimension, last dimension least significant, set
    when that dimension is rolled up. It distinguishes subtotals from groups with a null value.
    """
    order_lines = materialize(
        star.with_periods().sales(
            *dims, "order_number", "customer_key", "sales_amount", "quantity"
        )
    )
    cell_totals = order_lines.groupBy(*dims).agg(
        F.sum("sales_amount").alias("sales"),
        F.sum("quantity").alias("units"),
        count("*").alias("lines"),
    )
    cells = surrogate_key(cell_totals, dims, "cell").withColumn(
        "cell", col("cell").cast("int")
    )
    cell_count, line_count = cells.agg(count("*"), zeroifnull(F.sum("lines"))).first()
    cells = materialize(cells.coalesce(cell_count // _CELLS_PER_FILE + 1))
    # Wrap the dimensions in a struct to make the join null-safe.
    join_key = struct(*dims).alias("place")
    cell_lookup = Lookup.unique(cells.select(join_key, "cell"), "place")
    cell_lines = join_lookups(
        order_lines.select(join_key, "order_number", "customer_key"), cell_lookup
    )
    num_partitions = estimate_partitions(
        order_lines.sparkSession, line_count * 2 ** len(dims)
    )
    order_counts = _count_distinct_per_cell(
        cell_lines, cells, dims, "order_number", "orders", num_partitions
    )
    customer_counts = _count_distinct_per_cell(
        cell_lines, cells, dims, "customer_key", "customers", num_partitions
    )
    return (
        _expand_grouping_sets(cells, dims)
        .unionByName(order_counts, allowMissingColumns=True)
        .unionByName(customer_counts, allowMissingColumns=True)
        .groupBy(GROUPING_ID_COLUMN, *dims)
        .agg(
            F.sum("sales").alias("total_sales"),
            F.sum("units").alias("total_quantity"),
            zeroifnull(F.sum("orders")).alias("total_orders"),
            zeroifnull(F.sum("customers")).alias("total_customers"),
        )
    )
