"""Test that each data quality check flags exactly the rows that violate its rule."""

from datetime import date

from tallyhouse.quality import checks, profiles
from tallyhouse.quality.suites import run_suite
from tallyhouse.sources.inputs import DEFAULT_AS_OF
from tests.support import assert_rows, table


def test_primary_key_must_be_unique_and_not_null(spark):
    df = table(spark, "a int, b int", [(1, 1), (1, 1), (1, 2), (2, None)])
    assert_rows(checks.check_primary_key(df, ["a", "b"]), [(1, 1, 2), (2, None, 1)])
    assert_rows(checks.check_primary_key(df, ["a", "b"], allow_null=True), [(1, 1, 2)])


def test_whitespace_check_flags_only_leading_and_trailing_spaces(spark):
    df = table(
        spark, "s string", [(" a",), ("a ",), ("a b",), ("\ta\xa0",), ("",), (None,)]
    )
    assert_rows(checks.check_whitespace(df, ["s"]), [("s", " a"), ("s", "a ")])
    assert_rows(checks.check_whitespace(df, ["s"], allow_trailing=True), [("s", " a")])


def test_non_negative_check_allows_zero(spark):
    df = table(spark, "n int", [(-1,), (0,), (None,)])
    assert_rows(checks.check_non_negative(df, "n"), [(-1,), (None,)])


def test_null_date_does_not_mask_other_date_order_violations(spark):
    df = table(
        spark,
        "a int, b int, c int",
        [(2, None, 1), (2, 1, 1), (2, 2, None), (None, 1, 1)],
    )
    assert_rows(checks.check_date_order(df, "a", ["b", "c"]), [(2, None, 1), (2, 1, 1)])
    assert_rows(checks.check_interval(df, "a", "b"), [(2, 1, 1)])


def test_integer_dates_are_checked_by_range_only(spark):
    df = table(
        spark,
        "d int",
        [(0,), (18991231,), (19000101,), (20230230,), (20500102,), (None,)],
    )
    assert_rows(
        checks.check_int_date(df, ["d"]),
        [("d", None), ("d", 18991231), ("d", 20500102)],
    )


def test_date_range_boundaries(spark):
    invalid = [(date(1923, 12, 31),), (date(2014, 2, 2),)]
    df = table(
        spark,
        "d date",
        [*invalid, *invalid, (date(1924, 1, 1),), (date(2014, 2, 1),), (None,)],
    )
    assert_rows(
        checks.check_date_range(df, "d", date(1924, 1, 1), DEFAULT_AS_OF, 12), invalid
    )


def test_amounts_must_be_positive_and_equal_quantity_times_price(spark):
    invalid = [(7, 2, 3), (6, -2, -3), (0, 0, 3), (None, 2, 3), (1, 4, 2**62)]
    df = table(spark, "a bigint, q int, p bigint", [*invalid, *invalid, (6, 2, 3)])
    assert_rows(checks.check_amounts(df, "a", "q", "p"), invalid)


def test_null_parent_key_suppresses_unmatched_rows_when_null_aware(spark):
    child_df = table(spark, "k string", [("a ",), ("B",), ("B",), (None,)])
    parent_df = table(spark, "id string", [("A",), (None,)])
    unmatched = [("B",), ("B",)]
    assert_rows(
        checks.check_key_match(child_df, "k", parent_df.dropna(), "id"), unmatched
    )
    assert_rows(checks.check_key_match(child_df, "k", parent_df, "id"), [])
    assert_rows(
        checks.check_key_match(child_df, "k", parent_df, "id", null_aware=False),
        unmatched,
    )


def test_join_fanout_is_product_of_match_counts(spark):
    df = table(spark, "k string", [("a",), ("b",), ("c",), (None,)])
    first_lookup_df = table(
        spark, "x string", [("A",), ("a ",), ("b",), (None,), (None,)]
    )
    second_lookup_df = table(spark, "y string", [("a",)] * 3 + [("c",)] * 2)
    fanout_df = checks.check_join_fanout(
        df, "k", [(first_lookup_df, "x"), (second_lookup_df, "y")]
    )
    assert_rows(fanout_df, [("a", 6), ("c", 2)])


def test_foreign_key_check_flags_null_and_orphaned_keys(spark):
    fact_df = table(
        spark, "c int, p int", [(1, 1), (1, 9), (1, 9), (None, 1), (None, None)]
    )
    dimensions = {
        "c": table(spark, "c int, customer string", [(1, "Ann")]),
        "p": table(spark, "p int, product string", [(1, "Tent")]),
    }
    assert_rows(
        checks.check_foreign_keys(fact_df, dimensions),
        [
            (1, 9, "Ann", None),
            (1, 9, "Ann", None),
            (None, 1, None, "Tent"),
            (None,) * 4,
        ],
    )


def test_profiles_report_zero_counts_for_empty_table(spark):
    empty_df = table(spark, "n int, s string", [])
    assert_rows(profiles.profile_tables({"empty": empty_df}), [("empty", 2, 0, 0)])
    assert_rows(
        profiles.profile_columns(empty_df), [("n", 1, "int", 0), ("s", 2, "string", 0)]
    )


def test_suite_runs_every_check_and_writes_violations(spark, tmp_path):
    df = table(spark, "n int", [(-1,), (-2,), (3,)])
    suite = {
        "negative": lambda: checks.check_non_negative(df, "n"),
        "repeated": lambda: checks.check_primary_key(df, ["n"]),
    }
    results_df = run_suite(spark, suite, str(tmp_path))
    assert_rows(results_df, [("negative", 2, False), ("repeated", 0, True)])
    assert_rows(spark.read.parquet(str(tmp_path / "negative")), [(-1,), (-2,)])
