"""Test prefiltering the rows affected by an incoming batch without shuffling the full table."""

from pyspark.sql.functions import col

from tallyhouse.operators import sieve
from tallyhouse.operators.ordering import add_row_number_per_group
from tallyhouse.sources.scratch import materialize
from tests.support import (
    assert_rows,
    physical_plan,
    collect_rows,
    get_operators_above_scan,
    table,
)


def test_prefilter_keeps_all_rows_for_matching_keys_without_shuffle(
    large_scale, monkeypatch
):
    monkeypatch.setattr(sieve, "_WORDS", 16)
    df = materialize(
        large_scale.range(3000).select((col("id") % 1000).alias("key"), "id")
    )
    filtered_df = sieve.prefilter_by_keys(df, large_scale.range(100).toDF("key"), "key")
    assert "Exchange" not in get_operators_above_scan(filtered_df, "key:bigint")
    counts_by_key = dict(collect_rows(filtered_df.groupBy("key").count()))
    assert counts_by_key.keys() > set(range(100)) and len(counts_by_key) < 300
    assert set(counts_by_key.values()) == {3}


def test_small_groups_get_row_numbers_without_global_sort(large_scale):
    df = table(large_scale, "name int, value int", [(n // 2, -n) for n in range(40)])
    numbered_df = add_row_number_per_group(df, "name", ["value"], "position")
    assert "Join" not in physical_plan(numbered_df)
    assert_rows(numbered_df, [(n // 2, -n, 2 - n % 2) for n in range(40)])
