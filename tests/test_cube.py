"""Tests that cube distinct counts are exact and avoid shuffling string keys or per-level copies."""

from datetime import date
from itertools import takewhile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from tallyhouse.analytics.cube import CUBE_DIMENSIONS, sales_cube
from tests.support import (
    assert_rows,
    physical_plan,
    make_star,
    get_operators_above_scan,
)

COUNTRIES = ["Peru", "peru", "", None]
CUSTOMERS = [{"customer_key": n, "country": COUNTRIES[n % 4]} for n in range(20)]
PRODUCTS = [
    {"product_key": n, "product_categories": ["A", "A ", None][n % 3]} for n in range(6)
]

# Orders span customers and years, one order and one customer are hot keys, and every line is duplicated.
LINES = 2 * [
    {
        "order_number": ["HOT", None, f"O{n // 4}", f"O{n // 4}", f"O{n % 30}"][n % 5],
        "customer_key": [1, None, n % 23][n % 3],
        "product_key": n % 8 or None,
        "order_date": date(2020 + n % 4, 1, 1) if n % 7 else None,
        "sales_amount": n if n % 7 else None,
        "quantity": n % 2 or None,
    }
    for n in range(300)
]


@pytest.mark.parametrize("session", ["spark", "large_scale"])
def test_matches_builtin_cube_on_edge_cases(request, spark, session):
    star = make_star(spark, LINES, CUSTOMERS, PRODUCTS).with_periods()
    expected = (
        star.sales(
            *CUBE_DIMENSIONS, "order_number", "customer_key", "sales_amount", "quantity"
        )
        .cube(*CUBE_DIMENSIONS)
        .agg(
            F.grouping_id().alias("rolled_up"),
            F.sum("sales_amount").alias("total_sales"),
            F.sum("quantity").alias("total_quantity"),
            count_distinct("order_number").alias("total_orders"),
            count_distinct("customer_key").alias("total_customers"),
        )
    )
    cube = sales_cube(
        make_star(request.getfixturevalue(session), LINES, CUSTOMERS, PRODUCTS)
    )
    assert_rows(cube, expected.select(*cube.columns))


def test_empty_input_returns_empty_cube(spark):
    assert_rows(sales_cube(make_star(spark, [])), [])


def test_all_null_row_appears_in_every_grouping_set_with_zero_counts(spark):
    expected = [(grouping_id, *[None] * 5, 0, 0) for grouping_id in range(8)]
    assert_rows(sales_cube(make_star(spark, [{}])), expected)


def test_only_cell_ids_and_subtotals_are_shuffled(spark):
    cube = sales_cube(make_star(spark, LINES, CUSTOMERS, PRODUCTS))
    for distinct_column in "order_number", "customer_key":
        operators_from_root = reversed(get_operators_above_scan(cube, distinct_column))
        # After groups are exploded per grouping set, only sums are shuffled: by cell, then into the result.
        assert (
            list(takewhile("Generate".__ne__, operators_from_root)).count("Exchange")
            == 2
        )
    assert "collect_set(struct" not in physical_plan(cube)
