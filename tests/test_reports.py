"""Test reports on a stored fact table that is too large to aggregate without a shuffle."""

from datetime import date
from itertools import takewhile

import pytest

from tallyhouse.plans.reports import report_customers, report_products
from tallyhouse.plans.star import StarSchema
from tallyhouse.sources.inputs import DEFAULT_AS_OF
from tallyhouse.sources.scratch import materialize
from tests.support import assert_rows, make_star, get_operators_above_scan

SALES_LINES = [
    {
        "order_number": f"O{n // 3}" if n % 17 else None,
        "customer_key": [1, None, n % 50][n % 3],
        "product_key": [n % 40, 2, n % 7 or None][n % 3],
        "order_date": date(2024, 1 + n % 12, 1) if n % 11 else None,
        "sales_amount": n,
        "quantity": n % 4,
    }
    for n in range(600)
]


@pytest.mark.parametrize("report", [report_customers, report_products])
def test_order_lines_are_shuffled_once_and_not_expanded_for_distinct_counts(
    spark, large_scale, report
):
    def build_report(session):
        star = make_star(session, SALES_LINES)
        return report(
            StarSchema(materialize(star.lines), star.customers, star.products),
            DEFAULT_AS_OF,
        )

    report_df = build_report(large_scale)
    operators = get_operators_above_scan(report_df, "sales_amount")
    pre_agg_operators = list(takewhile(lambda op: "Aggregate" not in op, operators))
    assert (pre_agg_operators.count("Exchange"), pre_agg_operators.count("Expand")) == (
        1,
        0,
    )
    assert_rows(report_df, build_report(spark))
