"""Market basket analysis for cross-selling and bundling. Orders of all sizes are included."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, size

from tallyhouse.functions.text import match_key
from tallyhouse.operators.itemsets import Baskets


def _order_baskets(order_lines: DataFrame) -> Baskets:
    return Baskets(order_lines, col("sls_ord_num"), match_key("sls_prd_key"))


def products_bought_together(order_lines: DataFrame, min_orders: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` orders.

    ``lift`` is the ratio of observed co-occurrence to that expected for independent purchases.
    """
    baskets = _order_baskets(order_lines)
    item_a = get("members", 0)
    item_b = get("members", 1)
    support_product = col("orders_a").cast("double") * col("orders_b")
    return (
        baskets.frequent_sets(min_orders, max_size=2)
        .select(
            item_a["item"].alias("product_a"),
            item_b["item"].alias("product_b"),
            col("baskets").alias("pair_orders"),
            item_a["baskets"].alias("orders_a"),
            item_b["baskets"].alias("orders_b"),
        )
        .withColumn(
            "lift", col("pair_orders").cast("double") * baskets.count / support_product
        )
    )


def frequent_product_sets(
    order_lines: DataFrame,
    min_orders: int = 10,
    min_support: Fraction = Fraction(1, 10_000),
    max_size: int = 4,
) -> DataFrame:
    """Return itemsets meeting both ``min_orders`` and ``min_support``, a fraction of all orders."""
    baskets = _order_baskets(order_lines)
    min_count = max(min_orders, math.ceil(baskets.count * min_support))
    return baskets.frequent_sets(min_count, max_size).select(
        *(get("members", i)["item"].alias(f"product_{i + 1}") for i in range(max_size)),
        size("members").alias("set_size"),
        col("baskets").alias("order_count"),
    )
