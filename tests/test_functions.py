"""Unit tests for column expressions against hand-computed expected values."""

from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import avg

from tallyhouse.functions import amounts, arithmetic, dates, labels, text
from tallyhouse.plans import silver
from tests.support import collect_rows, table


@pytest.fixture
def check(spark):
    """Return a helper that checks a column function against typed (*inputs, expected) cases."""

    def assert_cases(func, input_types, cases):
        schema = {f"c{i}": dtype for i, dtype in enumerate(input_types.split())}
        input_df = table(spark, schema, [case[:-1] for case in cases])
        assert (
            collect_rows(input_df.withColumn("result", func(*map(F.col, schema))))
            == cases
        )

    return assert_cases


def test_division_truncates_toward_zero(check):
    cases = [(7, 2, 3), (-7, 2, -3), (7, -2, -3), (None, 2, None), (7, None, None)]
    check(arithmetic.int_div, "int int", [*cases, (7, 0, None)])
    check(arithmetic.int_div_or_zero, "int int", [*cases, (7, 0, 0), (None, 0, 0)])


def test_int_avg_ignores_nulls(spark):
    df = table(
        spark,
        "k int, v int",
        [(1, 10), (1, 11), (1, None), (2, -3), (2, -4), (3, None)],
    )
    means_df = df.groupBy("k").agg(arithmetic.int_avg("v")).orderBy("k")
    assert collect_rows(means_df) == [(1, 10), (2, -3), (3, None)]


def test_stable_round_rounds_half_away_from_zero_despite_float_error(spark):
    df = table(spark, "v double", [(0.1,), (0.6,), (0.7,), (0.0,)])
    mean_exprs = [
        arithmetic.stable_round(avg(sign * F.col("v") * 3), 1) for sign in (1, -1)
    ]
    assert collect_rows(df.agg(*mean_exprs)) == [(1.1, -1.1)]


def test_percent_label(check):
    cases = [
        (1, 2, "50%"),
        (1, 1, "100%"),
        (1, 200, "0.5%"),
        (2, 3, "66.667%"),
        (1, 200_000, "0.001%"),
        (-1, 200_000, "-0.001%"),
        (-1, 10**9, "0%"),
        (2**63 - 1, 2**63 - 1, "100%"),
        (None, 5, "%"),
        (5, 0, "%"),
    ]
    check(arithmetic.percent_label, "bigint bigint", cases)


def test_date_diffs_count_calendar_boundaries(check):
    year_boundary = (date(2023, 12, 31), date(2024, 1, 1))
    same_year = (date(2023, 1, 1), date(2023, 12, 31))
    check(dates.year_diff, "date date", [(*year_boundary, 1), (*same_year, 0)])
    check(
        dates.month_diff,
        "date date",
        [(*year_boundary, 1), (*year_boundary[::-1], -1), (*same_year, 11)],
    )


def test_parse_int_date_matches_python_for_every_month_and_day(check):
    def expected_date(value):
        try:
            return date(value // 10_000, value // 100 % 100, value % 100)
        except ValueError:
            return None

    years = (1000, 1582, 1900, 2000, 2023, 2024, 9999)
    int_dates = [
        year * 10_000 + mmdd for year in years for mmdd in [*range(1500), 2501, 9999]
    ]
    not_eight_digits = [
        None,
        0,
        5489,
        9990101,
        -20240101,
        100000101,
        2**31 - 1,
        -(2**31),
    ]
    cases = [(n, expected_date(n)) for n in int_dates] + [
        (n, None) for n in not_eight_digits
    ]
    check(dates.parse_int_date, "int", cases)


def test_strict_parsing_raises_only_on_invalid_calendar_dates(check):
    def parse_strict(value):
        return dates.parse_int_date(value, strict=True)

    check(parse_strict, "int", [(0, None), (None, None), (20010228, date(2001, 2, 28))])
    with pytest.raises(PySparkException, match="20010231 is no real day"):
        check(parse_strict, "int", [(20010231, None)])


@pytest.mark.parametrize(("hour", "boundary"), [(12, date(2014, 2, 1)), (0, None)])
def test_null_recent_date_keeps_boundary_date_except_at_midnight(check, hour, boundary):
    cases = [
        (date(2014, 2, 1), boundary),
        (date(2014, 2, 2), None),
        (date(1900, 1, 1),) * 2,
    ]
    check(
        lambda col: dates.null_recent_date(col, datetime(2026, 2, 1, hour), 12),
        "date",
        cases,
    )


def test_unknown_codes_become_na_but_unknown_countries_are_preserved(check):
    codes = [
        (" f ", "Female"),
        ("M", "Male"),
        ("Male", "n/a"),
        ("\tF", "n/a"),
        (None, "n/a"),
    ]
    check(lambda code: text.decode_codes(code, silver.CRM_GENDERS), "string", codes)
    countries = [
        (" de", "Germany"),
        ("USA", "United States"),
        (" ", "n/a"),
        (None, "n/a"),
        (" peru ", "peru"),
    ]
    check(
        lambda value: text.normalize_values(value, silver.COUNTRIES),
        "string",
        countries,
    )


def test_key_normalization(check):
    prefix_cases = [
        ("NASK1", "K1"),
        ("nasNASK1", "NASK1"),
        (" NASK1", " NASK1"),
        ("NAS", ""),
        (None, None),
    ]
    check(lambda key: text.strip_prefix(key, "NAS"), "string", prefix_cases)
    check(
        lambda key: text.strip_chars(key, "-"),
        "string",
        [("K--1- ", "K1 "), (None, None)],
    )
    check(
        text.match_key, "string", [(" k1  ", " K1"), ("k\t", "K\t"), ("weiß", "WEISS")]
    )


def test_prefer_source_falls_back_when_primary_is_unknown(check):
    cases = [
        ("Male", "Female", "Male"),
        ("n/a", "Female", "Female"),
        ("n/a", None, "n/a"),
    ]
    check(text.prefer_source, "string string", cases)


def test_full_name_keeps_separator_when_parts_are_null(check):
    check(
        text.full_name,
        "string string",
        [("A", "B", "A B"), (None, "B", " B"), (None, None, " ")],
    )


# (raw amount, raw quantity, raw price, repaired amount, repaired price)
REPAIR_CASES = [
    (20, 2, 10, 20, 10),
    (None, 2, 10, 20, 10),
    (-20, 2, 10, 20, 10),
    (21, 2, 10, 20, 10),
    (21, 2, None, 21, 10),
    (50, 2, -10, 20, 25),
    (20, 2, 0, 0, 10),
    (None, 2, -10, 20, None),
    (-7, 2, None, None, -3),
    (20, 0, 10, 0, 10),
    (20, 0, None, 20, None),
    (20, None, 10, 20, 10),
    (-(2**31), -1, -(2**31), -(2**31), 2**31),
    (1, 2**31 - 1, 2**31 - 1, (2**31 - 1) ** 2, 2**31 - 1),
]


def test_amount_and_price_repairs_use_raw_values(check):
    check(amounts.repair_amount, "int int int", [case[:4] for case in REPAIR_CASES])
    check(
        amounts.repair_price,
        "int int int",
        [(*case[:3], case[4]) for case in REPAIR_CASES],
    )


def test_band_boundaries(check):
    costs = [(-1, "Below 100"), (99, "Below 100"), (100, "100-500"), (500, "100-500")]
    check(
        labels.COST_BANDS.label,
        "int",
        [*costs, (1000, "500-1000"), (1001, "Above 1000")],
    )
    ages = [
        (19, "Under 20"),
        (20, "20-29"),
        (49, "40-49"),
        (50, "50+ Above"),
        (None, "50+ Above"),
    ]
    check(labels.AGE_BANDS.label, "int", ages)
    low_sales = [(None, "Low-Performer"), (9_999, "Low-Performer")]
    higher_sales = [
        (10_000, "Mid-Range"),
        (50_000, "Mid-Range"),
        (50_001, "High-Performer"),
    ]
    check(labels.PERFORMANCE_BANDS.label, "bigint", low_sales + higher_sales)


def test_customer_segment_boundaries(check):
    cases = [
        (12, 5001, "VIP"),
        (12, 5000, "Regular"),
        (11, 9000, "New"),
        (12, None, "New"),
        (None, 9000, "New"),
    ]
    check(labels.customer_segment, "int bigint", cases)
