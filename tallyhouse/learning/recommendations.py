"""Product recommendations based on popularity and association rules.

A product's score for a customer is the share of all customers who bought it, plus the mean
confidence of the association rules from the customer's purchased products to it. Customers with no
matching association rule fall back to weaker next-purchase rules. The result is the exact top N by
that score, without a cross join of customers and products: a product that no rule suggests can only
reach the top N on popularity alone.
"""

from __future__ import annotations

from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    inline,
    inline_outer,
    isnull,
    lag,
    lead,
    least,
    lit,
    row_number,
    sequence,
    size,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.analytics.baskets import products_bought_together
from tallyhouse.functions.text import match_key
from tallyhouse.operators.joins import Lookup, join_lookups
from tallyhouse.operators.ordering import surrogate_key, top_n_per_group
from tallyhouse.operators.skew import deal_by, estimate_partitions
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.scratch import materialize

# Upper bound on the floating-point error in a score.
_ROUNDING_TOLERANCE = 1e-9


class RuleSettings(NamedTuple):
    """Thresholds and smoothing priors for rule mining.

    An association rule needs at least ``min_orders`` shared orders and ``min_confidence``.
    Confidence is smoothed by adding ``prior_orders`` to the antecedent's order count, which
    discounts chance co-occurrences. ``prior_buyers`` does the same for next-purchase rules; it is
    much larger because those rules need only a single buyer.
    """

    min_orders: int = 3
    min_confidence: float = 0.05
    prior_orders: int = 10
    prior_buyers: int = 1000


def recommend_products(
    sales: DataFrame, cutoff: date, n: int = 10, settings: RuleSettings = RuleSettings()
) -> DataFrame:
    """Return the top ``n`` products that each customer had not bought before ``cutoff``."""
    history = sales.where(col("sls_order_dt") < lit(cutoff)).dropna(
        subset=["sls_cust_id", "sls_prd_key"]
    )
    jobs = (
        partial(_association_rules, settings=settings),
        _build_ownership_and_catalogue,
    )
    rules, (ownership, catalogue) = run_in_parallel(
        sales.sparkSession, lambda job: job(history), jobs
    )
    offers = _group_rules_by_product(rules, catalogue)
    purchases = _enrich_purchases(ownership, catalogue, offers, n)
    n_purchases, n_customers, max_owned_without_rule = purchases.agg(
        count("*"), count_if("is_last"), F.max(when(~col("has_rule"), col("products")))
    ).first()
    popularity = col("buyers") / max(n_customers, 1)
    # Every customer without a rule has at least n unpurchased products up to this rank.
    threshold_product = catalogue.where(
        col("rank") == (max_owned_without_rule or 0) + n
    )
    min_score = threshold_product.agg(F.max(popularity)).first()[0] or 0.0
    weak_rules = _next_purchase_rules(purchases.where("NOT starts_rule"), settings)
    weak_offers = _prune_rules(
        weak_rules, catalogue.withColumn("share", popularity), min_score
    )
    candidates = (
        _rule_candidates(purchases, offers)
        .unionByName(_weak_candidates(purchases.where("NOT has_rule"), weak_offers))
        .unionByName(
            _popular_candidates(purchases, catalogue), allowMissingColumns=True
        )
    )
    n_offers = offers.agg(F.sum(col("buyers") * size("offers"))).first()[0] or 0
    n_partitions = estimate_partitions(
        sales.sparkSession, n_purchases + n_offers + n * n_customers
    )
    affinity = zeroifnull(F.sum("confidence").cast("double") / F.max("products"))
    scored = (
        deal_by(candidates, n_partitions, "customer_id")
        .select("customer_id", "products", inline_outer("offers"))
        .groupBy("customer_id", "product")
        .agg(
            (F.max(popularity) + affinity).alias("score"),
            F.max(isnull("buyers")).alias("owned"),
        )
        .where("NOT owned")
        .drop("owned")
    )
    top_n = top_n_per_group(
        scored, ["customer_id"], [desc("score"), "product"], n, "list_rank"
    )
    lookup = Lookup.unique(catalogue.select("product", "product_number"), "product")
    return join_lookups(top_n, lookup).select(
        "customer_id", "list_rank", "product_number", "score"
    )


def _build_ownership_and_catalogue(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return distinct customer-product pairs and the catalogue with a ``rank`` by ``buyers``.

    ``product`` is a surrogate key in product number order, used because it is cheaper to shuffle.
    """
    ownership = materialize(
        history.groupBy(
            col("sls_cust_id").alias("customer_id"),
            match_key("sls_prd_key").alias("product_number"),
        ).agg(F.min("sls_order_dt").alias("first_bought"))
    )
    buyer_counts = ownership.groupBy("product_number").agg(count("*").alias("buyers"))
    products = surrogate_key(buyer_counts, ["product_number"], "product")
    return ownership, surrogate_key(products, [desc("buyers"), "product"], "rank")


def _association_rules(history: DataFrame, settings: RuleSettings) -> DataFrame:
    """Mine co-purchase rules from a product to a ``suggested`` product, with their ``confidence``.

    Confidences are decimals so that their sums do not depend on aggregation order.
    """
    directions = [
        struct(
            col(f"product_{antecedent}").alias("product_number"),
            col(f"product_{consequent}").alias("suggested"),
            (col("pair_orders") / (col(f"orders_{antecedent}") + settings.prior_orders))
            .cast("decimal(8,7)")
            .alias("confidence"),
        )
        for antecedent, consequent in ("ab", "ba")
    ]
    pairs = products_bought_together(history, settings.min_orders)
    rules = pairs.select(inline(array(*directions)))
    return materialize(rules.where(col("confidence") >= settings.min_confidence))


def _suggestion_struct(product_col: str, buyers: Column, confidence: Column) -> Column:
    return struct(
        col(product_col).alias("product"),
        buyers.cast("bigint").alias("buyers"),
        confidence.cast("decimal(8,7)").alias("confidence"),
    )


def _group_rules_by_product(rules: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return each antecedent ``product`` with its ``buyers`` count and its rules as ``offers``."""
    products = catalogue.select("product_number", "product", "buyers")
    keyed_rules = join_lookups(
        rules,
        Lookup.unique(
            products.toDF("suggested", "target", "target_buyers"), "suggested"
        ),
        Lookup.unique(products, "product_number"),
    )
    offers = collect_list(
        _suggestion_struct("target", col("target_buyers"), col("confidence"))
    )
    return materialize(
        keyed_rules.groupBy("product", "buyers").agg(offers.alias("offers"))
    )


def _enrich_purchases(
    ownership: DataFrame, catalogue: DataFrame, offers: DataFrame, n: int
) -> DataFrame:
    """Add per-customer window columns to each purchase, using a single shuffle by customer.

    ``gaps`` holds the popularity ranks around the purchase that are among the customer's top ``n``
    unpurchased products. No customer's window partition can exceed the catalogue size.
    """
    antecedents = offers.select("product", lit(True).alias("starts_rule"))
    products = (
        catalogue.drop("buyers").join(antecedents, "product", "left").fillna(False)
    )
    ranked = join_lookups(
        ownership, Lookup.unique(materialize(products), "product_number")
    )
    by_customer = Window.partitionBy("customer_id")
    by_date = by_customer.orderBy("first_bought", "product")
    by_rank = by_customer.orderBy("rank")
    rank = col("rank")
    row_num = row_number().over(by_rank)
    is_last = lead("rank").over(by_rank).isNull()
    gap_before = _inclusive_range(
        lag("rank", 1, 0).over(by_rank) + 1, least(rank, row_num + n) - 1
    )
    gap_after = _inclusive_range(rank + 1, when(is_last, row_num + n))
    n_partitions = estimate_partitions(ownership.sparkSession, ownership.count())
    return materialize(
        deal_by(ranked.drop("product_number"), n_partitions, "customer_id").select(
            "customer_id",
            "product",
            "starts_rule",
            lead("product").over(by_date).alias("next"),
            count("*").over(by_customer).alias("products"),
            F.max("starts_rule").over(by_customer).alias("has_rule"),
            is_last.alias("is_last"),
            concat(gap_before, gap_after).alias("gaps"),
        )
    )


def _inclusive_range(first: Column, last: Column) -> Column:
    """Return the integers from ``first`` to ``last``; empty if ``last`` is smaller or null."""
    return when(first <= last, sequence(first, last)).otherwise(array())


def _next_purchase_rules(purchases: DataFrame, settings: RuleSettings) -> DataFrame:
    """Mine rules from each product to the products its buyers bought next, at most one per purchase.

    Window partitions are bounded by the catalogue size, regardless of a product's buyer count.
    """
    buyers = F.sum("count").over(Window.partitionBy("product"))
    confidence = (col("count") / (buyers + settings.prior_buyers)).cast("decimal(8,7)")
    return materialize(
        purchases.groupBy("product", "next")
        .count()
        .select("product", "next", confidence.alias("confidence"))
        .dropna(subset=["next"])
    )


def _prune_rules(rules: DataFrame, catalogue: DataFrame, min_score: float) -> DataFrame:
    """Return the rules whose target product could reach ``min_score``, as ``offers``.

    A mean confidence cannot exceed the maximum, so ``share`` plus the maximum confidence is an
    upper bound on the score, and no pruned product can reach the top N.
    """
    max_confidence = rules.groupBy("next").agg(
        F.max("confidence").cast("double").alias("best")
    )
    products = catalogue.select(col("product").alias("next"), "buyers", "share")
    is_eligible = col("share") + col("best") + _ROUNDING_TOLERANCE >= min_score
    targets = materialize(
        products.join(max_confidence, "next")
        .where(is_eligible)
        .select("next", "buyers")
    )
    eligible_rules = join_lookups(rules, Lookup.unique(targets, "next")).dropna(
        subset=["buyers"]
    )
    offers = array(_suggestion_struct("next", col("buyers"), col("confidence")))
    return materialize(eligible_rules.select("product", offers.alias("offers")))


def _rule_candidates(purchases: DataFrame, offers: DataFrame) -> DataFrame:
    """Return one row per purchase with the ``offers`` for its product.

    The purchased product is included with null buyers to flag it as owned and avoid an anti join.
    """
    ownership = purchases.select("customer_id", "product", "products")
    owned_marker = array(_suggestion_struct("product", lit(None), lit(None)))
    offers_with_marker = coalesce(concat(owned_marker, "offers"), owned_marker)
    joined = join_lookups(ownership, Lookup.unique(offers.drop("buyers"), "product"))
    return joined.select("customer_id", "products", offers_with_marker.alias("offers"))


def _weak_candidates(purchases: DataFrame, offers: DataFrame) -> DataFrame:
    """Return one row per purchase and matching next-purchase rule."""
    ownership = purchases.select("customer_id", "product", "products")
    return join_lookups(ownership, Lookup(offers, "product")).dropna().drop("product")


def _popular_candidates(purchases: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return the N most popular products that each customer has not bought."""
    ranks = purchases.select("customer_id", explode("gaps").alias("rank"))
    products = materialize(
        catalogue.join(ranks.select("rank").distinct(), "rank", "semi")
    )
    popular = join_lookups(ranks, Lookup.unique(products, "rank")).dropna(
        subset=["product"]
    )
    offers = array(_suggestion_struct("product", col("buyers"), lit(None)))
    return popular.select("customer_id", offers.alias("offers"))
