"""Test catalog queries against their SQL definitions and shared physical plan constraints."""

import re
from itertools import takewhile
from typing import NamedTuple

import pyarrow as pa
import pytest

from tallyhouse.catalog import QUERIES
from tallyhouse.definitions import definitions, standalone_sql
from tallyhouse.plans.layers import DerivedLayers
from tallyhouse.session import with_settings
from tallyhouse.sources.inputs import DEFAULT_AS_OF, read_input
from tallyhouse.sources.schemas import GOLD
from tests.support import (
    assert_matches_sql,
    precompute_in_parallel,
    physical_plan,
    run_sql,
    get_operators_above_scan,
)

QUERIES_WITH_DEFINITIONS = [name for name in QUERIES if name in definitions()]

# One query for each access pattern on the stored star schema.
WAREHOUSE_QUERIES = [
    "fact_sales",
    "report_customers",
    "report_products",
    "key_metrics",
    "sales_by_month",
    "customer_segments",
    "category_share",
    "top_customers",
    "top_products_per_country",
    "product_abc_classes",
    "products_by_category",
    "shipping_performance",
    "customer_age_range",
    "gold_quality_suite",
]

SORT_COLUMNS = {
    "table_scan": ["product_number"],
    "product_hierarchy": ["product_categories", "subcategories", "product_name"],
    "products_by_category": ["product_categories"],
    "avg_cost_by_category": ["avg_product_cost"],
    "lines_by_product": ["product_name"],
    "sales_by_country": ["total_sales"],
    "items_by_country": ["sold_items"],
    "revenue_by_category": ["total_revenue"],
    "revenue_by_customer": ["total_spend"],
    "category_share": ["total_sales"],
    "top_products": ["rank_products"],
    "bottom_products": ["product_name"],
    "top_customers": ["customer_key"],
    "fewest_order_customers": ["customer_key"],
    "sales_by_month": ["order_date"],
    "sales_by_year_month": ["order_year", "order_month"],
    "sales_by_month_label": ["order_date"],
    "yearly_product_performance": ["product_name", "order_year"],
    "product_cost_bands": ["total_product"],
    "check_amounts": ["sls_sales", "sls_quantity", "sls_price"],
    "source_conflicts": ["cst_gndr", "gen"],
}


class QueryResult(NamedTuple):
    rows: pa.Table
    plan: str


@pytest.fixture(scope="module")
def outcomes(request, spark, awkward_folder):
    def run_query(name):
        # Drop durations, the only output that the SQL definitions cannot reproduce.
        result_df = QUERIES[name](spark, awkward_folder).drop("seconds")
        return QueryResult(result_df.toArrow(), physical_plan(result_df))

    return precompute_in_parallel(request, run_query)


@pytest.fixture(scope="module")
def warehouse_results(request, spark, awkward_warehouse):
    return precompute_in_parallel(
        request, lambda name: QUERIES[name](spark, awkward_warehouse.root).toArrow()
    )


@pytest.fixture(scope="module")
def scattered_layers(large_scale, awkward_folder):
    def read_repartitioned(name):
        return read_input(large_scale, awkward_folder, name).repartition(5)

    return DerivedLayers(read_repartitioned, DEFAULT_AS_OF)


@pytest.mark.parametrize("name", QUERIES_WITH_DEFINITIONS)
def test_query_matches_sql_definition(outcomes, awkward_folder, name):
    rows = outcomes[name].result().rows
    assert rows.num_rows > 0
    assert_matches_sql(rows, awkward_folder, standalone_sql(name))


@pytest.mark.parametrize("name", WAREHOUSE_QUERIES)
def test_warehouse_query_matches_sql_definition(
    warehouse_results, awkward_folder, name
):
    assert_matches_sql(
        warehouse_results[name].result(), awkward_folder, standalone_sql(name)
    )


@pytest.mark.parametrize("name", GOLD)
def test_gold_matches_sql_with_repartitioned_input_and_salted_joins(
    scattered_layers, awkward_folder, name
):
    assert_matches_sql(
        scattered_layers.gold(name).toArrow(), awkward_folder, standalone_sql(name)
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("total_sales", 1),
        ("sales_by_month", 1),
        ("customer_segments", 1),
        ("report_products", 2),
    ],
)
def test_order_lines_are_aggregated_before_further_shuffles(
    large_scale, awkward_folder, name, shuffles
):
    operators = get_operators_above_scan(
        QUERIES[name](large_scale, awkward_folder), "sls_sales"
    )
    pre_agg_operators = list(takewhile(lambda op: "Aggregate" not in op, operators))
    assert (pre_agg_operators.count("Exchange"), pre_agg_operators.count("Expand")) == (
        shuffles,
        0,
    )


@pytest.mark.parametrize("name", SORT_COLUMNS)
def test_sort_order_matches_sql_definition(outcomes, awkward_folder, name):
    expected = run_sql(awkward_folder, standalone_sql(name)).select(SORT_COLUMNS[name])
    assert (
        outcomes[name].result().rows.select(SORT_COLUMNS[name]).to_pylist()
        == expected.to_pylist()
    )


@pytest.mark.parametrize("name", QUERIES_WITH_DEFINITIONS)
def test_plan_has_no_cross_joins_or_python_operators(outcomes, name):
    forbidden = (
        r"CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow|ExistingRDD"
    )
    assert not re.findall(forbidden, outcomes[name].result().plan)


@pytest.mark.parametrize(
    "name", ["fact_sales", "check_date_order", "shipping_performance"]
)
def test_order_line_codegen_stays_under_jit_method_size_limit(
    spark, awkward_folder, capsys, name
):
    # The JVM does not JIT-compile methods above 8,000 bytes, which makes a scan ten times slower.
    session = with_settings(spark, {"spark.sql.adaptive.enabled": "false"})
    QUERIES[name](session, awkward_folder).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )
