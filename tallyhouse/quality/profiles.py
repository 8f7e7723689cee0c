"""Data profiling for table contents and the effects of cleaning."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    inline,
    lag,
    lit,
    struct,
    zeroifnull,
)

from tallyhouse.functions.amounts import repair_amount, repair_price
from tallyhouse.operators.shaping import union_labelled
from tallyhouse.sources.schemas import BRONZE
from tallyhouse.sources.warehouse import Warehouse


def _null_count(column: str) -> Column:
    return count("*") - count(column)


def profile_tables(
    tables: Mapping[str, DataFrame], count_nulls: bool = True
) -> DataFrame:
    """Return each table's ``column_count``, ``row_count`` and, optionally, ``null_cells``."""

    def compute_metrics(df: DataFrame) -> DataFrame:
        metrics = [
            lit(len(df.columns)).alias("column_count"),
            count("*").alias("row_count"),
        ]
        if count_nulls:
            metrics.append(sum(map(_null_count, df.columns)).alias("null_cells"))
        return df.agg(*metrics)

    return union_labelled(
        "table_name", {name: compute_metrics(df) for name, df in tables.items()}
    )


def profile_bronze_tables(warehouse: Warehouse) -> DataFrame:
    """Count the stored rows, rejected records and null cells of each bronze table."""
    stored_df = profile_tables(
        {table: warehouse.table("bronze", table) for table in BRONZE}
    )
    rejected_df = profile_tables(
        {table: warehouse.table("quarantine", table) for table in BRONZE},
        count_nulls=False,
    ).select("table_name", col("row_count").alias("rejected_count"))
    joined_df = stored_df.join(rejected_df, "table_name")
    return joined_df.select("table_name", "row_count", "rejected_count", "null_cells")


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's name, position, data type and null count in a single table scan."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(position).alias("ordinal_position"),
            lit(data_type).alias("data_type"),
            _null_count(name).alias("null_count"),
        )
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def profile_value_domains(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the rows for each distinct value of the given string columns, including null."""
    return (
        df.unpivot([], list(columns), "column_name", "column_value")
        .groupBy("column_name", "column_value")
        .agg(count("*").alias("row_count"))
    )


def preview_repairs(
    df: DataFrame, amount_col: str, quantity_col: str, price_col: str
) -> DataFrame:
    """Return each distinct amount, quantity and price before (``old_``) and after repair."""
    columns = col(amount_col), col(quantity_col), col(price_col)
    return (
        df.select(*columns)
        .distinct()
        .select(
            col(amount_col).cast("bigint").alias(f"old_{amount_col}"),
            repair_amount(*columns).alias(amount_col),
            quantity_col,
            col(price_col).cast("bigint").alias(f"old_{price_col}"),
            repair_price(*columns).alias(price_col),
        )
    )


def reconcile_sales(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Compute order line control totals per layer and their change from the previous layer.

    The tables must be in pipeline order and use the fact table's column names. Each is
    aggregated to one row before the layers are compared.
    """

    def compute_control_totals(position: int, sales_df: DataFrame) -> DataFrame:
        return sales_df.agg(
            lit(position).alias("_position"),
            count("*").alias("row_count"),
            count_distinct("order_number").alias("total_orders"),
            _null_count("order_date").alias("undated_rows"),
            zeroifnull(F.sum("sales_amount")).alias("total_sales"),
            zeroifnull(F.sum("quantity")).alias("total_quantity"),
        )

    def diff_from_previous(total_col: str) -> Column:
        return col(total_col) - lag(total_col).over(Window.orderBy("_position"))

    totals = {
        name: compute_control_totals(i, df)
        for i, (name, df) in enumerate(layers.items())
    }
    return (
        union_labelled("layer", totals)
        .withColumns(
            {
                "row_change": diff_from_previous("row_count"),
                "sales_change": diff_from_previous("total_sales"),
            }
        )
        .drop("_position")
    )


def profile_surrogate_keys(read_gold: Callable[[str], DataFrame]) -> DataFrame:
    """Return each surrogate key with its source keys, fact row count and main report metrics.

    A null key represents the fact rows with no matching dimension row, if there are any.
    """

    def profile_dimension(entity: str, orders_col: str) -> DataFrame:
        def select_with_key(table: str, **columns: str) -> DataFrame:
            aliased_cols = (col(source).alias(name) for name, source in columns.items())
            return read_gold(table).select(
                struct(f"{entity}_key").alias("key"), *aliased_cols
            )

        source_keys_df = select_with_key(
            f"dim_{entity}s", source_id=f"{entity}_id", source_number=f"{entity}_number"
        )
        metrics_df = select_with_key(
            f"report_{entity}s",
            name=f"{entity}_name",
            segment=f"{entity}_segment",
            total_orders=orders_col,
            total_sales="total_sales",
            last_order_date="last_order_date",
        )
        counts_df = (
            select_with_key("fact_sales")
            .groupBy("key")
            .agg(count("*").alias("fact_rows"))
        )
        return (
            source_keys_df.join(counts_df, "key", "full")
            .join(metrics_df, "key", "left")
            .fillna(0, ["fact_rows"])
            .withColumn("key", col("key")[f"{entity}_key"])
            .withColumnRenamed("key", "surrogate_key")
        )

    customers_df = profile_dimension("customer", "total_orders")
    products_df = profile_dimension("product", "total_order")
    return union_labelled(
        "table_name", {"dim_customers": customers_df, "dim_products": products_df}
    )
