"""Test sketch-based estimates against exact results."""

from bisect import bisect_left, bisect_right
from datetime import date

import pytest
from pyspark.sql.functions import col, when

from tallyhouse.analytics import queries, sketches
from tallyhouse.definitions import standalone_sql
from tallyhouse.sources.schemas import CLEANED
from tests.support import assert_rows, collect_rows, run_sql, table


def test_distinct_counts_are_within_three_percent(spark, medium_folder):
    exact = collect_rows(
        run_sql(medium_folder, standalone_sql("exact_distinct_counts"))
    )
    estimated = {
        row[:2]: row[2:]
        for row in collect_rows(queries.approx_distinct_customers(spark, medium_folder))
    }
    assert len(estimated) == len(exact)
    for grain, period, line_count, *distinct_counts in exact:
        assert estimated[grain, period][0] == line_count
        assert estimated[grain, period][1:] == pytest.approx(distinct_counts, rel=0.03)


def test_distinct_counts_exclude_nulls_and_include_empty_strings(spark):
    lines = [{"sls_order_dt": date(2024, 5, 6), "sls_ord_num": ""}, {"sls_cust_id": 1}]
    monthly_df = sketches.monthly_sketches(
        table(spark, CLEANED["crm_sales_details"], lines)
    )
    periods = [("month", date(2024, 5, 1)), ("year", date(2024, 1, 1)), ("all", None)]
    assert_rows(
        sketches.distinct_counts(monthly_df), [(*period, 1, 0, 1) for period in periods]
    )


def test_percentiles_are_actual_order_values_within_rank_tolerance(
    spark, medium_folder
):
    values_by_year = dict(
        collect_rows(run_sql(medium_folder, standalone_sql("order_values_by_year")))
    )
    estimated = collect_rows(queries.approx_order_value_quantiles(spark, medium_folder))
    assert len(estimated) == len(values_by_year) * len(sketches.PERCENTILES)
    for year, percentile, order_count, value in estimated:
        rank = order_count * percentile / 100
        tolerance = order_count / sketches.PERCENTILE_ACCURACY + 1
        assert (
            order_count == len(values_by_year[year]) and value in values_by_year[year]
        )
        assert bisect_left(values_by_year[year], value) <= rank + tolerance
        assert bisect_right(values_by_year[year], value) >= rank - tolerance


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    num_rows, bucket = 400_000, col("id") % 1000
    key = (
        when(bucket < 300, None)
        .when(bucket < 400, -1)
        .when(bucket < 410, -2)
        .when(bucket < 414, -3)
        .otherwise(col("id"))
    )
    df = spark.range(num_rows, numPartitions=7).select(
        key.alias("n"), key.cast("string").alias("s")
    )
    heavy_hitters = {
        row[:2]: row[2]
        for row in collect_rows(sketches.find_heavy_hitters(df, ["n", "s"]))
    }
    expected = {
        (column, key): n
        for column in "ns"
        for key, n in [("-1", 40_000), ("-2", 4_000)]
    }
    assert heavy_hitters == pytest.approx(expected, abs=num_rows / 1000)
