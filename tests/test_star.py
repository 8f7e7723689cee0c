"""Test silver rules, the star schema and analytics on small inputs with hand-computed results."""

from datetime import date, datetime

from pyspark.sql import functions as F

from tallyhouse.analytics import measures, queries, segments, trends
from tallyhouse.functions.labels import Bands
from tallyhouse.plans import reports, silver
from tallyhouse.sources.inputs import DEFAULT_AS_OF
from tallyhouse.sources.schemas import BRONZE, CLEANED
from tests.support import (
    assert_rows,
    make_layers,
    physical_plan,
    collect_rows,
    make_star,
    table,
)


def test_due_date_comes_from_its_own_column_unless_due_on_shipment(spark):
    lines = [
        {"sls_ship_dt": 20010108, "sls_due_dt": due_date} for due_date in (20010113, 0)
    ]
    raw_df = table(spark, BRONZE["crm_sales_details"], lines)
    assert_rows(
        silver.clean_sales(raw_df).select("sls_due_dt"), [(date(2001, 1, 13),), (None,)]
    )
    due_on_shipment_df = silver.clean_sales(raw_df, due_on_shipment=True)
    assert_rows(due_on_shipment_df.select("sls_due_dt"), [(date(2001, 1, 8),), (None,)])


def test_product_end_dates_are_derived_per_full_raw_key(spark):
    versions = [
        {"prd_key": key, "prd_start_dt": datetime(year, 7, 1)}
        for key, year in [("AA-BB-P1", 1992), ("AA-BB-P1", 1993), ("CC-DD-P1", 1994)]
    ]
    cleaned_df = silver.clean_products(table(spark, BRONZE["crm_prd_info"], versions))
    assert_rows(
        cleaned_df.select("cat_id", "prd_key", "prd_cost", "prd_end_dt"),
        [
            ("AA_BB", "P1", 0, date(1993, 6, 30)),
            ("AA_BB", "P1", 0, None),
            ("CC_DD", "P1", 0, None),
        ],
    )


def test_duplicate_join_keys_fan_out_lines_even_if_lookup_columns_are_not_selected(
    large_scale,
):
    star = make_layers(
        large_scale,
        crm_cust_info=[{"cst_id": 1, "cst_key": "K1"}],
        erp_loc_a101=[("K-1", "US"), ("k-1 ", "DE")],
        crm_prd_info=[{"prd_key": "AA-BB-P1"}],
        erp_px_cat_g1v2=[{"id": "AA_BB", "cat": "Tents"}] * 3,
        crm_sales_details=[
            {"sls_cust_id": 1, "sls_prd_key": "p1", "sls_sales": 10},
            {"sls_cust_id": 2, "sls_prd_key": "P2", "sls_sales": 1},
        ],
    ).star
    keys = [(product, customer) for product in (1, 2, 3) for customer in (1, 2)]
    assert_rows(star.sales("product_key", "customer_key"), [*keys, (None, None)])
    assert_rows(
        star.totals(["country"], sales="sales_amount"),
        [("Germany", 30), ("United States", 30), (None, 1)],
    )


def test_sale_without_a_customer_is_reported_under_a_null_key(spark):
    sale = {"order_number": "A", "order_date": date(2026, 3, 31), "sales_amount": 7}
    star = make_star(spark, [sale, {"customer_key": 1, "sales_amount": 9}])
    (row,) = reports.report_customers(star, DEFAULT_AS_OF).collect()
    assert row[:11] == (None, None, " ", None, "50+ Above", "New", -1, 1, 7, 7, 0)


def test_customer_report_accepts_custom_age_bands(spark):
    customer = {"customer_key": 1, "birthdate": date(1980, 12, 31)}
    star = make_star(
        spark, [{"customer_key": 1, "order_date": date(2025, 1, 1)}], [customer]
    )
    report_df = reports.report_customers(
        star, DEFAULT_AS_OF, Bands({"young": 45}, above="mature")
    )
    assert_rows(report_df.select("age", "age_group"), [(46, "mature")])


def test_product_report_averages_line_prices_and_keeps_undated_sales(spark):
    lines = [
        {"product_key": 1, "sales_amount": a, "quantity": q}
        for a, q in [(10, 1), (60, 3), (5, 0)]
    ]
    (row,) = reports.report_products(make_star(spark, lines), DEFAULT_AS_OF).collect()
    assert (row.total_sales, row.avg_selling_price) == (75, 15.0)
    assert (row.avg_order_revenue, row.lifespan, row.avg_monthly_revenue) == (
        0,
        None,
        None,
    )


def test_moving_average_price_is_truncated_mean_of_truncated_means(spark):
    lines = [
        {"order_date": date(2024, m, 9), "price": p}
        for m, p in [(1, 10), (1, 11), (3, 13)]
    ]
    prices_df = trends.cumulative_sales(make_star(spark, lines))
    assert collect_rows(prices_df.select("average_price", "moving_average_price")) == [
        (10, 10),
        (13, 11),
    ]


def test_year_over_year_comparison_skips_years_without_sales(spark):
    lines = [
        {"order_date": date(y, 1, 1), "sales_amount": a}
        for y, a in [(1998, 100), (2000, 101)]
    ]
    assert collect_rows(
        trends.yearly_performance(make_star(spark, lines), "product_name")
    ) == [
        (1998, None, 100, None, None, "No change", 100, 0, "Average"),
        (2000, None, 101, 100, 1, "Increase", 100, 1, "Above Average"),
    ]


def test_rolling_customer_count_is_distinct_within_window(spark):
    lines = [
        {"sls_cust_id": customer, "sls_order_dt": date(2024, 1, day), "sls_sales": 1}
        for customer, day in [(1, 1), (1, 2), (2, 2), (None, 6)]
    ]
    rolling_df = trends.rolling_daily_sales(
        table(spark, CLEANED["crm_sales_details"], lines), 2, 3
    )
    assert_rows(
        rolling_df.select(
            F.day("order_date"), "total_sales", "sales_2d", "customers_3d"
        ),
        [
            (1, 1, 1, 1),
            (2, 2, 3, 2),
            (3, 0, 2, 2),
            (4, 0, 0, 2),
            (5, 0, 0, 0),
            (6, 1, 1, 0),
        ],
    )


def test_null_customer_is_segmented_but_not_counted(spark):
    assert_rows(
        segments.customer_segments(make_star(spark, [{"sales_amount": 1}])),
        [("New", 0)],
    )


def test_empty_star_has_zero_counts_and_null_sums(spark):
    metrics = dict(collect_rows(measures.key_metrics(make_star(spark, []))))
    assert metrics == {
        name: 0 if "Nr." in name else None for name in measures.KEY_METRICS.values()
    }


def test_stored_star_prunes_unused_columns_and_dimensions(spark, awkward_warehouse):
    plan = physical_plan(queries.revenue_by_category(spark, awkward_warehouse.root))
    assert "ReadSchema: struct<product_key:bigint,sales_amount:bigint>" in plan
    assert "customer" not in plan
    assert plan.index("Join") < plan.index("HashAggregate(keys=[product_key")
