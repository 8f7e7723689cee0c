"""Hand-computed test cases for analytics, previews and loads, covering nulls and ties."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from tallyhouse.analytics import cube, operations, rankings, segments, trends
from tallyhouse.incremental.queries import customer_history
from tallyhouse.jobs import queries as loads
from tallyhouse.quality import checks, previews
from tallyhouse.sources.schemas import CLEANED, GOLD, INPUTS
from tests.support import make_arrow_table, assert_rows, make_star, table

JANUARY = date(2024, 1, 1)
MARCH = date(2024, 3, 1)


@pytest.fixture
def folder_of(tmp_path_factory):
    def write_inputs(**rows_by_table):
        folder = tmp_path_factory.mktemp("data")
        for name, schema in INPUTS.items():
            pq.write_table(
                make_arrow_table(schema, rows_by_table.get(name, [])),
                folder / f"{name}.parquet",
            )
        return str(folder)

    return write_inputs


def rows_to_dicts(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_sales(spark, columns, *rows):
    return table(spark, CLEANED["crm_sales_details"], rows_to_dicts(columns, *rows))


def test_discarded_and_retained_counts_sum_to_input_count(spark, folder_of):
    records = [
        (1, "old", JANUARY),
        (1, "new", MARCH),
        (2, "x", None),
        (2, " x", None),
        (2, "x", None),
    ]
    records += [(None, "no id", MARCH), (3, "only", None)]
    folder = folder_of(
        crm_cust_info=rows_to_dicts("cst_id cst_firstname cst_create_date", *records)
    )
    discarded_df = previews.latest_per_key(spark, folder).select(
        "cst_id", "cst_firstname", "row_count"
    )
    assert_rows(discarded_df, [(1, "old", 1), (2, "x", 2), (None, "no id", 1)])
    assert loads.silver_customers(spark, folder).count() == len(records) - 4


TWELVE = date(2014, 2, 1)
ELEVEN = date(2014, 2, 2)
START = datetime(2024, 1, 1)
LATER = datetime(2024, 3, 1)

RAW_VALUES = {
    "crm_cust_info": [(1, "K", " Al ", "\tBo", " s", "?", None)],
    "crm_prd_info": [
        (1, "AA-BB-P-1", None, None, "r ", START, None),
        (2, "AA-BB-P-1", None, -3, "r ", LATER, START),
    ],
    "crm_sales_details": [(None, None, None, 20240301, 20230229, 0, 7, 2, -5)] * 2,
    "erp_cust_az12": [("nasK", TWELVE, "male"), ("NASNASK", ELEVEN, "male")],
    "erp_loc_a101": [("K-1", " de"), ("K-1", " de"), (None, ""), ("-", None)],
}
EXPECTED_PREVIEWS = {
    "trim_columns": [
        ("cst_firstname", " Al ", "Al", 1),
        ("cst_lastname", "\tBo", "\tBo", 1),
    ],
    "decode_codes": [
        ("cst_marital_status", " s", "Single", 1),
        ("cst_gndr", "?", "n/a", 1),
        ("prd_line", "r ", "Road", 2),
        ("gen", "male", "Male", 2),
    ],
    "normalize_values": [(" de", "Germany", 2), ("", "n/a", 1), (None, "n/a", 1)],
    "fill_default": [(None, 0, 1), (-3, -3, 1)],
    "parse_int_date": [
        ("sls_order_dt", 20240301, MARCH, 2),
        ("sls_ship_dt", 20230229, None, 2),
        ("sls_due_dt", 0, None, 2),
    ],
    "strip_prefix": [("nasK", "K", 1), ("NASNASK", "NASK", 1)],
    "strip_chars": [("K-1", "K1", 2), (None, None, 1), ("-", "", 1)],
    "null_recent_date": [(TWELVE, TWELVE, 1), (ELEVEN, None, 1)],
    "repair_amount": [(7, 2, -5, 10, 2)],
    "repair_price": [(7, 2, -5, 3, 2)],
    "split_composite_key": [("AA-BB-P-1", 2, "AA_BB", "P-1")],
    "prefer_source": [(1, "Male", 1)],
    "derive_validity": [
        (1, "AA-BB-P-1", START, None, date(2024, 2, 29)),
        (2, "AA-BB-P-1", LATER, START, None),
    ],
    "current_rows": [(2, "AA-BB-P-1", LATER, START)],
}


@pytest.mark.parametrize("name", EXPECTED_PREVIEWS)
def test_preview_shows_how_raw_values_are_transformed(spark, folder_of, name):
    assert_rows(
        getattr(previews, name)(spark, folder_of(**RAW_VALUES)), EXPECTED_PREVIEWS[name]
    )


def test_republishing_replaces_all_five_gold_tables(spark, folder_of):
    for count in 2, 1:
        lines = [(n, f"P{n}", 20240101) for n in range(count)]
        folder = folder_of(
            crm_cust_info=[{"cst_id": n} for n in range(count)],
            crm_prd_info=[{"prd_key": f"AA-BB-P{n}"} for n in range(count)],
            crm_sales_details=rows_to_dicts(
                "sls_cust_id sls_prd_key sls_order_dt", *lines
            ),
        )
        loads.publish_gold(spark, folder)
        assert [spark.sql(f"SELECT * FROM {name}").count() for name in GOLD] == [
            count
        ] * 5


def test_strict_silver_load_stops_at_first_invalid_table(spark, folder_of):
    folder = folder_of(
        crm_cust_info=rows_to_dicts(
            "cst_id cst_firstname", (1, f" {'é' * 50} "), (None, "x" * 51)
        ),
        crm_sales_details=rows_to_dicts(
            "sls_ord_num sls_due_dt", ("x" * 51, 20230229), (None, 123)
        ),
        erp_loc_a101=[("K", "x" * 60)],
    )
    assert_rows(
        loads.enforce_silver_limits(spark, folder),
        [
            ("crm_cust_info", 0, 50, 0, "loaded", 1),
            ("crm_prd_info", 0, None, 0, "loaded", 0),
            ("crm_sales_details", 1, 51, 1, "failed", None),
            ("erp_cust_az12", 0, None, 0, "skipped", None),
            ("erp_loc_a101", 1, 60, 0, "skipped", None),
            ("erp_px_cat_g1v2", 0, None, 0, "skipped", None),
        ],
    )


def test_sales_join_to_customer_version_as_of_order_date(spark, folder_of):
    folder = folder_of(
        crm_cust_info=rows_to_dicts(
            "cst_id cst_key cst_create_date", (1, "A", JANUARY), (1, "Z", MARCH)
        ),
        crm_cust_delta=rows_to_dicts(
            "cst_id cst_key cst_create_date delivery_no",
            (1, "A", date(2024, 2, 1), 1),
            (1, None, MARCH, 1),
        ),
        crm_sales_details=rows_to_dicts(
            "sls_cust_id sls_order_dt sls_sales",
            *((1, 20200101, 1), (1, 20240229, 2), (1, 20240301, None), (1, 0, 8)),
        ),
    )
    history = customer_history(spark, folder)
    assert_rows(
        history.select(
            "version_no", "cst_key", "valid_to", "line_count", "total_sales"
        ),
        [(1, "A", date(2024, 2, 29), 2, 3), (2, None, None, 1, 0)],
    )


def test_join_key_audit_reports_first_finding_per_key(spark):
    left = table(
        spark, "a string", [("fine",), ("Fine ",), ("lost",), ("many",), (None,)]
    )
    right = table(spark, "b string", [("FINE",), ("many",), ("MANY",), ("",), ("",)])
    assert_rows(
        checks.audit_join_keys(left, "a", right, "b"),
        [
            (None, "null_key", 1, 0),
            ("LOST", "left_only", 1, 0),
            ("", "right_only", 0, 2),
            ("MANY", "multiplied", 1, 2),
        ],
    )


def test_revenue_bridge_decomposes_year_over_year_change(spark):
    yearly_sales = [
        (1, 2023, 10, 3),
        (1, 2024, 30, 5),
        (2, 2023, 7, 1),
        (3, 2024, 4, 1),
        (None, 2020, 1, 1),
    ]
    lines = [
        (key, date(year, 1, 1), sales, units)
        for key, year, sales, units in yearly_sales
    ]
    star = make_star(
        spark, rows_to_dicts("product_key order_date sales_amount quantity", *lines)
    )
    assert_rows(
        trends.revenue_bridge(star, "product_categories"),
        [(None, 2024, 17, 4, 7, 6, 14, 34)],
    )


def test_cube_counts_multi_year_order_once_in_grand_total(spark):
    lines = [("A", 1, JANUARY, 5), ("A", 1, None, 2), (None, None, JANUARY, None)]
    star = make_star(
        spark,
        rows_to_dicts("order_number customer_key order_date sales_amount", *lines),
    )
    assert_rows(
        cube.sales_cube(star, ["order_year"]),
        [(0, 2024, 5, None, 1, 1), (0, None, 2, None, 1, 1), (1, None, 7, None, 1, 1)],
    )


def test_cohorts_count_distinct_customers_per_month(spark):
    lines = [
        (1, JANUARY, 1),
        (1, JANUARY, 2),
        (2, JANUARY, 4),
        (1, MARCH, None),
        (None, MARCH, 8),
        (3, None, 8),
    ]
    cohorts = segments.cohort_retention(
        make_sales(spark, "sls_cust_id sls_order_dt sls_sales", *lines)
    )
    assert_rows(cohorts, [(JANUARY, 0, 2, 2, 1.0, 7), (JANUARY, 2, 2, 1, 0.5, None)])


def test_customer_segment_carries_forward_through_inactive_year(spark):
    yearly_sales = [
        (1, 2021, 5000),
        (1, 2023, 1),
        (2, 2021, None),
        (2, 2022, 5000),
        (None, 2022, 9),
    ]
    lines = [
        (customer, date(year, 6, 1), amount) for customer, year, amount in yearly_sales
    ]
    assert_rows(
        segments.segment_migration(
            make_sales(spark, "sls_cust_id sls_order_dt sls_sales", *lines)
        ),
        [
            (2021, None, "New", 2),
            (2022, "New", "New", 1),
            (2022, "New", "Regular", 1),
            (2023, "New", "VIP", 1),
            (2023, "Regular", "Regular", 1),
        ],
    )


def test_margin_uses_highest_cost_valid_on_order_date(spark):
    versions = [
        ("P", JANUARY, date(2024, 2, 29), 3, "Road"),
        ("P", MARCH, None, 4, "Road"),
        ("p", MARCH, None, 5, "Road"),
    ]
    versions = rows_to_dicts(
        "prd_key prd_start_dt prd_end_dt prd_cost prd_line", *versions
    )
    lines = [
        ("P", JANUARY, 10, 2),
        ("p ", MARCH, 10, 1),
        ("P", MARCH, None, 1),
        (None, MARCH, 7, 1),
    ]
    sales = make_sales(spark, "sls_prd_key sls_order_dt sls_sales sls_quantity", *lines)
    assert_rows(
        operations.margin_at_order_date(
            sales, table(spark, CLEANED["crm_prd_info"], versions)
        ),
        [
            (JANUARY, "Road", 1, 10, 6, 4),
            (MARCH, "Road", 1, 10, 5, 5),
            (MARCH, None, 1, 7, None, None),
        ],
    )


def test_shipping_percentiles_are_not_interpolated(spark):
    lines = [(JANUARY, date(2024, 1, day), date(2024, 1, 4)) for day in (2, 2, 4, 12)]
    lines += [(MARCH, JANUARY, None), (JANUARY, None, None)]
    star = make_star(spark, rows_to_dicts("order_date shipping_date due_date", *lines))
    assert_rows(operations.shipping_performance(star), [(None, 2024, 4, 4.0, 1, 11, 1)])


def test_abc_classes_break_ties_by_key_and_include_upper_bounds(spark):
    lines = [(2, 40), (1, 40), (3, 15), (4, 5), (5, 0), (None, 99)]
    assert_rows(
        rankings.product_abc_classes(
            make_star(spark, rows_to_dicts("product_key sales_amount", *lines))
        ),
        [
            (1, 40, 1, 0.4, "A"),
            (2, 40, 2, 0.8, "A"),
            (3, 15, 3, 0.95, "B"),
            (4, 5, 4, 1.0, "C"),
        ],
    )
