"""Test operators against brute-force Python results, on skewed data and without broadcasts."""

from collections import Counter
from datetime import date, datetime, timedelta
from itertools import accumulate, combinations, groupby
from random import Random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import asc, col, date_add, desc, lit, spark_partition_id

from tallyhouse.operators import joins, ordering, shaping, versions
from tallyhouse.operators.components import connected_components, build_hub_edges
from tallyhouse.operators.itemsets import Baskets
from tallyhouse.operators.joins import Lookup, join_lookups
from tallyhouse.plans.gold import build_customer_attributes
from tallyhouse.session import with_settings
from tallyhouse.sources.schemas import CLEANED
from tests.support import assert_rows, physical_plan, collect_rows, table


@pytest.fixture
def random():
    return Random(7)


def nulls_first(row):
    return [(value is not None, value) for value in row]


def get_largest_partition_fraction(df):
    sizes = Counter(collect_rows(df.select(spark_partition_id())))
    return max(sizes.values()) / sizes.total()


class TestLookupJoin:
    def test_matches_left_join_with_skew_on_either_side(self, large_scale):
        # Key 1 is hot on the left, 2 on the right and 3 on both; 4 and 5 are hot but unmatched.
        left_keys = [1] * 200 + [2] + [3, 4, None] * 70 + [*range(10, 300)]
        right_keys = [1, 1] + [2, 3, 5, None] * 70 + [*range(200, 400)]
        left, right = (
            [(key, n) for n, key in enumerate(keys)] for keys in (left_keys, right_keys)
        )
        joined_df = join_lookups(
            table(large_scale, "k int, l int", left * 2),
            Lookup(table(large_scale, "k int, r int", right), "k"),
        )
        expected = [
            (key, left_value, right_value)
            for key, left_value in left * 2
            for right_value in [r for k, r in right if k == key and k is not None]
            or [None]
        ]
        assert_rows(joined_df, expected)

    @pytest.mark.parametrize("hot", [1, None])
    def test_salts_skewed_left_key(self, large_scale, hot):
        df = table(
            large_scale, "k int, n int", [(hot if n % 2 else n, n) for n in range(4000)]
        )
        lookup_df = table(large_scale, "k int, name int", [(k, k) for k in range(4000)])
        assert (
            get_largest_partition_fraction(join_lookups(df, Lookup(lookup_df, "k")))
            < 0.3
        )

    def test_salts_skewed_lookup_key(self, large_scale):
        df = table(large_scale, "k int", [(k,) for k in range(4000)])
        lookup_df = table(
            large_scale, "k int, n int", [(1 if n % 2 else n, n) for n in range(8000)]
        )
        assert (
            get_largest_partition_fraction(join_lookups(df, Lookup(lookup_df, "k")))
            < 0.3
        )

    def test_salts_key_skewed_by_earlier_join_fanout(self, large_scale):
        df = table(large_scale, "k int", [(k,) for k in range(2000)])
        fanout_lookup = Lookup(
            table(large_scale, "k int, n int", [(1, n) for n in range(2000)]), "k"
        )
        unique_lookup = Lookup(
            table(large_scale, "k int", [(k,) for k in range(2000)]), "k"
        )
        assert (
            get_largest_partition_fraction(
                join_lookups(df, fanout_lookup, unique_lookup)
            )
            < 0.3
        )

    def test_salts_key_with_half_percent_of_rows_in_chained_joins(self, large_scale):
        session = with_settings(large_scale, {"spark.sql.shuffle.partitions": 300})
        ids_df = session.range(40_000, numPartitions=1)
        customers_df = ids_df.selectExpr(
            "if(id % 200 = 0, '', string(id)) AS cst_key", "id AS cst_id"
        )
        for name in CLEANED["crm_cust_info"].keys() - set(customers_df.columns):
            customers_df = customers_df.withColumn(name, lit(""))
        erp_df = ids_df.selectExpr(
            "string(id) AS cid", "'' AS bdate", "'' AS gen", "'' AS cntry"
        )
        attributes_df = build_customer_attributes(customers_df, erp_df, erp_df)
        assignments = collect_rows(
            attributes_df.select("customer_number", spark_partition_id())
        )
        hot_key_counts = Counter(
            partition_id for key, partition_id in assignments if key == ""
        )
        assert (len(assignments), hot_key_counts.total()) == (40_000, 200)
        assert max(hot_key_counts.values()) < 50

    def test_hot_key_detection_does_not_recompute_shuffle(self, large_scale):
        shuffled_df = large_scale.range(100).groupBy((col("id") % 7).alias("k")).count()
        joined_df = join_lookups(
            shuffled_df, Lookup(shuffled_df.toDF("k", "again"), "k")
        )
        assert "Aggregate" not in physical_plan(joined_df)

    def test_partitioning_is_deterministic_across_task_retries(self, large_scale):
        df = table(large_scale, "k int, n int", [(1, n) for n in range(1000)])
        lookup = Lookup(table(large_scale, "k int", [(1,)]), "k")

        def get_partition_assignments(order):
            joined_df = join_lookups(df.sortWithinPartitions(order), lookup)
            return joined_df.select("n", spark_partition_id())

        assert_rows(
            get_partition_assignments(asc("n")), get_partition_assignments(desc("n"))
        )

    def test_broadcasts_only_within_the_size_limit(self, spark):
        assert joins.fits_broadcast(spark.range(10))
        assert not joins.fits_broadcast(spark.range(10**9))
        joined_df = join_lookups(spark.range(10**9), Lookup(spark.range(10), "id"))
        assert "BroadcastHashJoin" in physical_plan(joined_df)

    def test_rejects_mismatched_join_key_types(self, large_scale):
        lookup = Lookup(table(large_scale, "k bigint", [(1,)]), "k")
        with pytest.raises(TypeError, match="same type"):
            join_lookups(table(large_scale, "k int", [(1,)]), lookup)

    def test_anti_join_keeps_duplicates_and_null_keys(self, large_scale):
        left_df = table(large_scale, "k int", [(1,), (2,), (2,), (None,)])
        right_df = table(large_scale, "k int", [(1,), (1,), (None,)])
        assert_rows(joins.anti_join(left_df, right_df, "k"), [(2,), (2,), (None,)])


def test_as_of_join_matches_latest_version_on_or_before_date(spark):
    first, second, third = (date(2024, 1, day) for day in (1, 2, 3))
    df = table(
        spark,
        "k int, day date",
        [(1, first), (1, second), (1, third), (2, third), (None, third)],
    )
    prices = [(1, second, 5), (1, third, None), (1, None, 9), (None, first, 7)]
    joined_df = joins.as_of_join(
        df, table(spark, "k int, day date, price int", prices), "k", "day"
    )
    expected = [
        (1, first, None),
        (1, second, 5),
        (1, third, None),
        (2, third, None),
        (None, third, None),
    ]
    assert_rows(joined_df, expected)


class TestOrdering:
    def test_surrogate_keys_are_dense_and_ordered_across_partitions(
        self, large_scale, random
    ):
        values = [
            (random.choice([None, "a", "é", "🌲", "ｚ"]), random.randrange(99))
            for _ in range(600)
        ]
        values += [("a", None)] * 300
        df = table(large_scale, "s string, n int", values).repartition(5)
        expected = [
            (key, *row)
            for key, row in enumerate(sorted(values, key=nulls_first), start=11)
        ]
        keyed_df = ordering.surrogate_key(df, ["s", "n"], "key", after=10)
        assert_rows(keyed_df, expected)
        assert "Exchange" not in physical_plan(keyed_df)
        assert get_largest_partition_fraction(keyed_df) < 0.3

    def test_surrogate_key_handles_empty_input(self, spark):
        assert_rows(ordering.surrogate_key(table(spark, "n int", []), ["n"], "key"), [])

    def test_running_totals_span_partitions_and_skip_nulls(self, large_scale, random):
        amounts = [random.choice([None, -5, 3, 2**40]) for _ in range(300)]
        df = table(
            large_scale,
            "n int, amount bigint",
            random.sample([*enumerate(amounts)], 300),
        )
        running_totals = accumulate(amount or 0 for amount in amounts)
        expected = [
            (n, amounts[n], n + 1, total) for n, total in enumerate(running_totals)
        ]
        assert_rows(
            ordering.add_running_totals(df, ["n"], "at", {"sum": "amount"}), expected
        )

    def test_quantile_scores_count_strictly_lower_rows(self, large_scale, random):
        values = [
            (random.choice([1, 1, 1, 2, 9]), random.randrange(500)) for _ in range(203)
        ]
        metrics = {"more": col("a"), "less": -col("b")}
        scored_df = ordering.add_quantile_scores(
            table(large_scale, "a int, b bigint", values), metrics, 5
        )

        def score(is_lower):
            return 1 + 5 * sum(is_lower) // len(values)

        expected = [
            (a, b, score(x < a for x, _ in values), score(y > b for _, y in values))
            for a, b in values
        ]
        assert_rows(scored_df, expected)


class TestVersions:
    def test_latest_per_key_drops_null_keys_and_sorts_null_dates_last(self, spark):
        df = table(
            spark,
            "k int, at int",
            [(1, 1), (1, 2), (1, 2), (1, None), (2, None), (None, 9)],
        )
        latest_df = versions.latest_per_key(df, ["k"], ["at"])
        assert_rows(latest_df, [(1, 2), (2, None)])
        assert "row_number(), 1, Partial" in physical_plan(latest_df)

    def test_end_date_is_day_before_next_version_starts(self, large_scale, random):
        starts = [None] + [
            datetime(2024, 1, 1) + timedelta(hours=11 * n) for n in range(30)
        ]
        values = [
            (random.choice([None, 1, 1, 2]), random.choice(starts), random.randrange(2))
            for _ in range(200)
        ]
        expected = []
        for _, group in groupby(
            sorted(values, key=nulls_first), key=lambda row: row[0]
        ):
            history = list(group)
            for row, next_start in zip(
                history, [start for _, start, _ in history[1:]] + [None]
            ):
                expected.append(
                    (*row, next_start and next_start.date() - timedelta(days=1))
                )
        df = table(large_scale, "k int, start timestamp_ntz, n int", values)
        assert_rows(
            versions.derive_validity(df, ["k"], "start", "end", ["n"]), expected
        )

    def test_derive_end_dates_spreads_hot_key_across_partitions(self, large_scale):
        start = date_add(lit(date(2024, 1, 1)), (col("id") % 10).cast("int"))
        df = large_scale.range(8000, numPartitions=8).withColumns(
            {"k": lit(1), "start": start}
        )
        history_df = versions.derive_validity(df, ["k"], "start", "end", ["id"])
        assert get_largest_partition_fraction(history_df.where("end IS NOT NULL")) < 0.3


class TestShaping:
    def test_conform_schema_selects_reorders_and_casts_columns(self, spark):
        df = table(spark, "extra int, name string, id int", [(0, "abc", 1)])
        conformed_df = shaping.conform_schema(
            df, {"id": "bigint", "name": "string"}, max_length=3
        )
        assert conformed_df.dtypes == [("id", "bigint"), ("name", "string")]
        assert_rows(conformed_df, [(1, "abc")])

    def test_conform_schema_rejects_strings_over_max_length(self, spark):
        df = table(spark, "name string", [("abcd",)])
        with pytest.raises(PySparkException, match="name holds more than 3"):
            shaping.conform_schema(df, {"name": "string"}, max_length=3).collect()

    def test_repeat_rows_numbers_copies_consecutively_across_chunks(self, spark):
        counts = (1, 10_000, 20_001)
        df = table(spark, "n bigint", [(n,) for n in counts])
        expected = [(n, copy) for n in counts for copy in range(1, n + 1)]
        assert_rows(shaping.repeat_rows(df, col("n"), "copy"), expected)

    def test_split_composite_key_extracts_all_parts_from_original_value(self, spark):
        df = table(spark, "key string", [("AB-CD-123",), ("AB",), (None,)])
        parts_df = shaping.split_composite_key(
            df, "key", {"key": (7, None), "head": (1, 5)}
        )
        assert_rows(parts_df, [("123", "AB-CD"), ("", "AB"), (None, None)])


class TestComponents:
    def test_finds_long_chains_stars_and_cycles(self, spark, random):
        nodes = random.sample(range(-200, 200), 400)
        chain = nodes[:100]
        star = nodes[100:380]
        cycle = nodes[380:]
        edges = [
            *zip(chain, chain[1:]),
            *((max(star), n) for n in star),
            *zip(cycle, cycle[1:] + cycle[:1]),
        ]
        expected = [
            (n, min(component))
            for component in (chain, star, cycle)
            for n in component
            if n != min(component)
        ]
        assert_rows(
            connected_components(table(spark, "a int, b int", edges * 2)), expected
        )

    def test_shared_value_produces_one_edge_per_node(self, large_scale):
        values = [(n, "hot") for n in range(500)] + [
            (7, "hot"),
            (1, None),
            (2, None),
            (3, "own"),
        ]
        edges_df = build_hub_edges(
            table(large_scale, "node int, v string", values), "node", "v"
        )
        assert_rows(edges_df, [(n, 0) for n in range(1, 500)])


class TestItemsets:
    @staticmethod
    def found(session, baskets, min_support, max_size, block_size):
        lines = [
            (basket_id, item)
            for basket_id, items in enumerate(baskets)
            for item in items
        ]
        df = table(session, "b int, i int", lines + lines[:9] + [(None, 1), (1, None)])
        basket_items = Baskets(df, col("b"), col("i"), block_size)
        itemsets_df = basket_items.frequent_sets(min_support, max_size)
        return {
            tuple(items): n
            for items, n in collect_rows(itemsets_df.select("members.item", "baskets"))
        }

    @pytest.mark.parametrize("block_size", [4, 100])
    def test_matches_brute_force_regardless_of_block_size(
        self, spark, random, block_size
    ):
        baskets = [random.sample(range(12), random.randint(1, 4)) for _ in range(60)]
        baskets += [random.sample(range(24), size) for size in (5, 7, 9, 9, 14, 24)]
        counts = Counter(
            subset
            for items in baskets
            for n in (2, 3, 4)
            for subset in combinations(sorted(items), n)
        )
        expected = {subset: count for subset, count in counts.items() if count >= 3}
        assert self.found(spark, baskets, 3, 4, block_size) == expected

    def test_large_basket_is_counted_without_enumerating_pairs(self, spark):
        # Enumerating the pairs of the first basket would produce 200 million rows.
        pairs = [[n, n + 1] for n in range(0, 20_000, 2)]
        itemsets = self.found(
            spark, [range(20_000), *pairs, *pairs], 3, 2, block_size=256
        )
        assert itemsets == {tuple(pair): 3 for pair in pairs}
