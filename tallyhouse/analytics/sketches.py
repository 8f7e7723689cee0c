"""Approximate aggregations that use fixed-size sketches to avoid large shuffles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    trunc,
    when,
    xxhash64,
    year,
    zeroifnull,
)

from tallyhouse.operators.shaping import union_labelled
from tallyhouse.sources import files

# A sketch with 2**14 registers takes about 16 kB, and has a standard error of 0.8%.
SKETCH_PRECISION = 14

MONTHLY_SKETCHES = {
    "order_month": "date",
    "line_count": "bigint",
    "customers": "binary",
    "orders": "binary",
}

PERCENTILES = (25, 50, 75, 90, 99)
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000

# Tracking this many values bounds the error of each estimated count to 0.1% of the total row count.
TRACKED_VALUES = 4_000


def monthly_sketches(sales: DataFrame) -> DataFrame:
    """Aggregate order lines by month, with HyperLogLog sketches of customers and orders."""

    def build_hll_sketch(column: str) -> Column:
        # Hash first because the sketch ignores empty strings, which are valid order numbers.
        hashed = when(col(column).isNotNull(), xxhash64(column))
        return hll_sketch_agg(hashed, SKETCH_PRECISION)

    return (
        sales.groupBy(trunc("sls_order_dt", "MM").alias("order_month"))
        .agg(
            count("*").alias("line_count"),
            build_hll_sketch("sls_cust_id").alias("customers"),
            build_hll_sketch("sls_ord_num").alias("orders"),
        )
        .dropna(subset=["order_month"])
    )


def store_monthly_sketches(sales: DataFrame, output_path: str) -> DataFrame:
    """Write the monthly sketches to a new Parquet directory and read them back."""
    files.write_parquet(monthly_sketches(sales), output_path)
    return files.read_parquet(sales.sparkSession, MONTHLY_SKETCHES, output_path)


def distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers and orders per month, year and overall by merging sketches."""
    period_starts = {"month": col("order_month"), "year": trunc("order_month", "YYYY")}
    aggregations = (
        zeroifnull(F.sum("line_count")).alias("line_count"),
        hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
        hll_sketch_estimate(hll_union_agg("orders")).alias("approx_orders"),
    )
    counts_by_grain = {
        grain: sketches.groupBy(start.alias("period_start")).agg(*aggregations)
        for grain, start in period_starts.items()
    }
    overall_counts = sketches.agg(lit(None).alias("period_start"), *aggregations)
    return union_labelled("grain", {**counts_by_grain, "all": overall_counts})


def order_value_quantiles(
    sales: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of total order value by the year of each order's earliest date."""
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        sales.dropna(subset=["sls_ord_num", "sls_order_dt", "sls_sales"])
        .groupBy("sls_ord_num")
        .agg(
            year(F.min("sls_order_dt")).alias("order_year"),
            F.sum("sls_sales").alias("value"),
        )
        .groupBy("order_year")
        .agg(
            count("*").alias("total_orders"),
            lit(list(percentiles)).alias("percentile"),
            percentile_approx("value", fractions, PERCENTILE_ACCURACY).alias(
                "order_value"
            ),
        )
        .select(
            "order_year",
            "total_orders",
            inline(arrays_zip("percentile", "order_value")),
        )
        .select("order_year", "percentile", "total_orders", "order_value")
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find non-null values that occur in at least ``min_share`` of all rows, in a single pass.

    There are no false negatives for ``min_share`` of 0.4% or more, but values with only half that
    share may appear as false positives.
    """
    share_threshold = min_share * 0.75
    top_k = lit(int(2 / min_share))
    sketches = [
        call_function("approx_top_k", col(column), top_k, lit(TRACKED_VALUES))
        .cast("array<struct<key_value: string, approx_lines: bigint>>")
        .alias(column)
        for column in columns
    ]
    return (
        df.agg(count("*").alias("_rows"), *sketches)
        .unpivot("_rows", list(columns), "column_name", "frequent")
        .select("_rows", "column_name", inline("frequent"))
        .dropna(subset=["key_value"])
        .where(col("approx_lines") >= col("_rows") * share_threshold)
        .drop("_rows")
    )
