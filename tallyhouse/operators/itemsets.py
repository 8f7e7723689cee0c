"""Exact frequent itemset mining for baskets of any size.

Infrequent items are pruned first and the rest are ranked by ascending support, so larger itemsets
can be looked up by their rarest member. Only baskets of bounded size are collected into a single
row. The largest bulk baskets are probed for candidate pairs instead of being expanded into pairs.

Line items, and pairs from a large catalogue, have few duplicates, so map-side aggregation would
hold nearly all of them in memory. They are repartitioned first, with the partition count scaled to
the data volume.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    element_at,
    explode,
    floor,
    get,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.operators.joins import Lookup, join_lookups
from tallyhouse.operators.ordering import surrogate_key, top_n_per_group
from tallyhouse.operators.shaping import union_all
from tallyhouse.operators.skew import (
    materialize_if_shuffled,
    find_hot_keys,
    salt_count,
    estimate_partitions,
)
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.scratch import materialize

# Maximum basket size for direct pair enumeration, which bounds the pairs per input row.
BLOCK_SIZE = 256

# The largest per-group limit that Spark pushes below a shuffle by default.
_MAX_DEFERRED_ITEMS = 1000

# A task can collect this many line items into baskets, or count this many pairs, in under 100 MB.
_ROWS_PER_TASK = 250_000

# Above this partition count Spark buffers shuffle writes, so increase the rows per task first.
_MAX_SHUFFLE_PARTITIONS = 200
_MAX_ROWS_PER_TASK = 500_000


class Baskets:
    """The distinct items of ``count`` baskets. Input rows may contain duplicates and nulls."""

    def __init__(
        self,
        rows: DataFrame,
        basket: Column,
        item: Column,
        block_size: int = BLOCK_SIZE,
    ) -> None:
        lines = materialize_if_shuffled(
            rows.select(basket.alias("basket"), item.alias("item"))
        )
        line_count = lines.count()
        self._tasks = _estimate_in_memory_partitions(rows.sparkSession, line_count)
        self._block_size = block_size
        hot_keys = find_hot_keys(lines, ["basket"], self._tasks, line_count)["basket"]
        lines = lines.dropna()
        is_hot = salt_count("basket", hot_keys) > 1

        # Count regular baskets during aggregation, and hot and bulk ones after materialization.
        regular_stats = Observation()
        large_stats = Observation()
        is_bulk = col("size") > block_size
        metrics = (
            count_if(~is_bulk).alias("listed"),
            count_if(is_bulk).alias("bulk"),
            _total_pair_count(when(~is_bulk, col("size"))).alias("pairs"),
        )
        non_hot_lines = (
            lines.where(~is_hot)
            .repartition(self._tasks, "basket")
            .groupBy("basket")
            .agg(collect_set("item").alias("items"))
            .withColumn("size", F.size("items"))
            .observe(regular_stats, *metrics)
            .select("basket", explode("items").alias("item"), is_bulk.alias("is_large"))
        )
        hot_lines = lines.where(is_hot).distinct().withColumn("is_large", lit(True))
        contents = materialize(non_hot_lines.unionByName(hot_lines))
        self._contents = contents.drop("is_large")
        self._bulk_sizes = materialize(
            contents.where("is_large")
            .groupBy("basket")
            .agg(count("*").alias("size"))
            .observe(large_stats, *metrics)
            .where(is_bulk)
        )
        self._bulk_count = large_stats.get["bulk"]
        self._listed_pair_count = regular_stats.get["pairs"] + large_stats.get["pairs"]
        self.count = (
            regular_stats.get["listed"] + large_stats.get["listed"] + self._bulk_count
        )

    def frequent_sets(self, min_support: int, max_size: int) -> DataFrame:
        """Find all itemsets of size 2 to ``max_size`` that occur in ``min_support`` or more baskets.

        ``baskets`` is the itemset's support count. ``members`` lists its items in ascending order,
        as structs of the ``item`` and its own support count, ``baskets``.
        """
        item_counts = self._contents.groupBy("item").agg(count("*").alias("baskets"))
        items = surrogate_key(
            item_counts.where(col("baskets") >= min_support),
            ["baskets", "item"],
            "rank",
        )
        ranked = (
            join_lookups(self._contents, Lookup(items.select("item", "rank"), "item"))
            .select("basket", "rank")
            .dropna()
        )
        if max_size > 2:
            ranked = materialize(ranked)
        pair_counts = self._pair_counts(ranked, items, min_support)
        pairs = materialize(
            pair_counts.select(array("a", "b").alias("ranks"), "baskets")
        )
        return _with_members(
            union_all(_grow_frequent_itemsets(pairs, ranked, min_support, max_size)),
            items,
        )

    def _pair_counts(
        self, ranked: DataFrame, items: DataFrame, min_support: int
    ) -> DataFrame:
        """Compute the exact support count of every frequent pair ``a`` < ``b``.

        Each item's ``min_support`` - 1 largest bulk baskets are deferred (excluded from pair
        enumeration). A frequent pair is still generated by the smallest basket that contains it,
        while the very largest baskets generate no pairs. They are only probed for candidate pairs
        found in other baskets.
        """
        direct_pair_count = self._listed_pair_count
        num_partitions = max(
            self._tasks, estimate_partitions(ranked.sparkSession, direct_pair_count)
        )
        if not self._bulk_count:
            return _count_frequent_pairs(
                [_enumerate_pairs(ranked, num_partitions)],
                direct_pair_count,
                min_support,
                items,
            )
        with_sizes = materialize(
            join_lookups(ranked, Lookup(self._bulk_sizes, "basket"))
        )
        bulk = with_sizes.where("size IS NOT NULL")
        largest_first = [desc("size"), "basket"]
        defer_limit = min(min_support - 1, _MAX_DEFERRED_ITEMS)
        deferred = materialize(
            top_n_per_group(bulk, ["rank"], largest_first, defer_limit, "place")
        )
        non_deferred = materialize(bulk.join(deferred, ["basket", "rank"], "left_anti"))
        bulk_pair_count = (
            non_deferred.groupBy("basket")
            .count()
            .agg(_total_pair_count(col("count")))
            .first()[0]
        )
        enumerated_pairs = [
            _enumerate_pairs(with_sizes.where("size IS NULL"), num_partitions),
            _enumerate_pairs_in_blocks(non_deferred, self._block_size),
        ]
        candidates = materialize(
            _count_frequent_pairs(
                enumerated_pairs,
                direct_pair_count + bulk_pair_count,
                min_support - self._bulk_count,
                items,
            )
        )
        # Any occurrence not yet counted is in a basket deferred for a, or else deferred for b only.
        occurrences = [
            candidates,
            _find_pair_occurrences(candidates, "a", deferred, "b", bulk),
            _find_pair_occurrences(candidates, "b", deferred, "a", non_deferred),
        ]
        return _count_frequent_pairs(
            occurrences, candidates.count(), min_support, items
        )


def _estimate_in_memory_partitions(spark: SparkSession, size: int) -> int:
    """Estimate the partition count needed to aggregate ``size`` line items or pairs in memory."""
    preferred = min(math.ceil(size / _ROWS_PER_TASK), _MAX_SHUFFLE_PARTITIONS)
    return max(
        get_shuffle_partitions(spark), preferred, math.ceil(size / _MAX_ROWS_PER_TASK)
    )


def _total_pair_count(size: Column) -> Column:
    """Build an aggregate for the total number of item pairs in baskets of the given sizes."""
    return zeroifnull(F.sum(floor(size / 2 * (size - 1))))


def _count_frequent_pairs(
    occurrences: list[DataFrame], size: int, min_support: int, items: DataFrame
) -> DataFrame:
    """Sum ``baskets`` for at most ``size`` pairs of ``items`` and filter by ``min_support``.

    If the distinct pairs might not fit in the session's shuffle partitions, they are aggregated and
    pruned across more partitions. A pair can only overload a task if even its rarer item occurs in
    more than ``_ROWS_PER_TASK`` baskets; such pairs are salted and aggregated in two stages.
    """
    pairs = union_all(occurrences)
    spark = items.sparkSession
    support = F.sum("baskets").alias("baskets")
    is_frequent = col("baskets") >= min_support
    item_count, non_hot_count = items.agg(
        count("*"), count_if(col("baskets") <= _ROWS_PER_TASK)
    ).first()
    if _estimate_in_memory_partitions(
        spark, min(size, math.comb(item_count, 2))
    ) > get_shuffle_partitions(spark):
        is_salted = col("a") > non_hot_count
        pairs = (
            pairs.withColumn("part", when(is_salted, spark_partition_id()))
            .repartition(_estimate_in_memory_partitions(spark, size), "a", "b", "part")
            .groupBy("a", "b", "part")
            .agg(support)
            .where(is_frequent | is_salted)
        )
    return pairs.groupBy("a", "b").agg(support).where(is_frequent)


def _enumerate_pairs(ranked: DataFrame, num_partitions: int) -> DataFrame:
    """Emit one row per item pair per basket. The baskets must be of bounded size."""
    higher_ranks = F.slice("ranks", col("position") + 2, F.size("ranks"))
    return (
        ranked.repartition(num_partitions, "basket")
        .groupBy("basket")
        .agg(sort_array(collect_list("rank")).alias("ranks"))
        .select("ranks", posexplode("ranks").alias("position", "a"))
        .select("a", explode(higher_ranks).alias("b"), lit(1).alias("baskets"))
    )


def _enumerate_pairs_in_blocks(non_deferred: DataFrame, block_size: int) -> DataFrame:
    """Pair each bulk basket's non-deferred items, using a blocked self-join to spread the load."""
    num_blocks = ceil(col("size") / block_size)

    def build_join_side(
        rank_col: str, block_col: str, other_block_col: str
    ) -> DataFrame:
        return non_deferred.select(
            "basket",
            col("rank").alias(rank_col),
            pmod(xxhash64("rank"), num_blocks).alias(block_col),
            explode(sequence(lit(0), num_blocks - 1)).alias(other_block_col),
        )

    # Force a sort-merge join: Spark's size estimate ignores the explode, so it might broadcast.
    return (
        build_join_side("a", "block_a", "block_b")
        .join(
            build_join_side("b", "block_b", "block_a").hint("merge"),
            ["basket", "block_a", "block_b"],
        )
        .where(col("a") < col("b"))
        .select("a", "b", lit(1).alias("baskets"))
    )


def _find_pair_occurrences(
    pairs: DataFrame,
    first_col: str,
    first_lines: DataFrame,
    second_col: str,
    second_lines: DataFrame,
) -> DataFrame:
    """Emit a row per pair and basket with one item in ``first_lines`` and one in ``second_lines``."""
    basket_lookup = Lookup(
        first_lines.select(col("rank").alias(first_col), "basket"), first_col
    )
    return (
        join_lookups(pairs, basket_lookup)
        .join(
            second_lines.withColumnRenamed("rank", second_col),
            ["basket", second_col],
            "left_semi",
        )
        .select("a", "b", lit(1).alias("baskets"))
    )


def _grow_frequent_itemsets(
    pairs: DataFrame, ranked: DataFrame, min_support: int, max_size: int
) -> list[DataFrame]:
    """Find frequent itemsets level by level (Apriori), returning one DataFrame per size from 2.

    An itemset is extended with each item that forms a frequent pair with its last member, provided
    that replacing that member with the item also gives a frequent itemset. Support is counted only
    for these candidates.
    """
    extensions = pairs.select(
        get("ranks", 0).alias("last"), get("ranks", 1).alias("partner")
    )
    levels = [pairs]
    for size in range(3, max_size + 1):
        previous_level = levels[-1].select("ranks")
        candidates = materialize(
            previous_level.withColumn("last", element_at("ranks", -1))
            .join(extensions, "last")
            .withColumn(
                "swapped", array_append(F.slice("ranks", 1, size - 2), col("partner"))
            )
            .join(previous_level.toDF("swapped"), "swapped", "left_semi")
            .select(array_append("ranks", col("partner")).alias("ranks"))
        )
        if candidates.isEmpty():
            break
        support_counts = _count_itemset_support(candidates, size, ranked)
        levels.append(materialize(support_counts.where(col("baskets") >= min_support)))
    return levels


def _count_itemset_support(
    candidates: DataFrame, size: int, ranked: DataFrame
) -> DataFrame:
    """Count baskets per itemset by joining on its rarest member and semi-joining on the rest."""
    by_rarest_item = Lookup(candidates.withColumn("rank", get("ranks", 0)), "rank")
    matches = join_lookups(ranked, by_rarest_item).where(col("ranks").isNotNull())
    for position in range(1, size):
        probe = matches.withColumn("rank", get("ranks", position))
        matches = probe.join(ranked, ["basket", "rank"], "left_semi")
    return matches.groupBy("ranks").agg(count("*").alias("baskets"))


def _with_members(itemsets: DataFrame, items: DataFrame) -> DataFrame:
    members = items.select("rank", struct("item", "baskets").alias("member"))
    return (
        join_lookups(
            itemsets.withColumn("rank", explode("ranks")), Lookup(members, "rank")
        )
        .groupBy("ranks", "baskets")
        .agg(sort_array(collect_list("member")).alias("members"))
        .drop("ranks")
    )
