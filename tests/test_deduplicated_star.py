"""Tests that the deduplicated star shuffles order lines once per dimension without sorting by key."""

from tallyhouse.jobs import queries
from tallyhouse.operators import skew
from tallyhouse.operators.joins import Lookup, join_lookups
from tallyhouse.sources.schemas import GOLD
from tallyhouse.sources.scratch import materialize
from tests.support import assert_rows, physical_plan, get_operators_above_scan, table


def test_enriched_fact_is_read_without_rejoining_dimensions(spark, awkward_folder):
    enriched_df = queries.deduplicated_star(spark, awkward_folder)
    assert "Join" not in physical_plan(enriched_df)
    fact_df = spark.table("deduplicated_fact_sales")
    assert fact_df.columns == list(GOLD["fact_sales"])
    for dimension in "customer", "product":
        fact_df = fact_df.join(
            spark.table(f"deduplicated_dim_{dimension}s"), f"{dimension}_key", "left"
        )
    assert_rows(enriched_df, fact_df.select(*enriched_df.columns))


def test_lookup_join_avoids_sort_and_scales_partitions_with_row_count(
    large_scale, monkeypatch
):
    monkeypatch.setattr(skew, "_ROWS_PER_TASK", 50)
    lines = [(n % 300 if n % 3 else 7, n) for n in range(1000)]
    lines_df = materialize(table(large_scale, "key int, line int", lines))
    lookup_df = materialize(
        table(large_scale, "key int, value int", [(n, -n) for n in range(200)])
    )
    joined_df = join_lookups(lines_df, Lookup(lookup_df, "key"))
    assert "Sort" not in get_operators_above_scan(joined_df, "line:int")
    assert joined_df.rdd.getNumPartitions() == 20
    assert_rows(joined_df, [(key, n, -key if key < 200 else None) for key, n in lines])
