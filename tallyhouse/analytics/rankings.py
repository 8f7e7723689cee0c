"""Product and customer rankings. Ties break by ascending name or key for deterministic results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, desc, when

from tallyhouse.functions.arithmetic import widen_integer
from tallyhouse.operators.ordering import add_running_totals, top_n, top_n_per_group
from tallyhouse.plans.star import StarSchema

# Columns that identify a customer in rankings. The key distinguishes customers with the same name.
CUSTOMER_COLUMNS = ("customer_key", "first_name", "last_name")

# A product gets the first class whose threshold exceeds the sales share of higher-ranked products.
ABC_PERCENTAGES = {"A": 80, "B": 95, "C": 100}


def top_n_by_revenue(
    star: StarSchema, group_cols: Sequence[str], n: int, rank_col: str | None = None
) -> DataFrame:
    """Return the top ``n`` groups by revenue, optionally with their rank in ``rank_col``."""
    revenue = star.totals(group_cols, total_revenue="sales_amount")
    return top_n(revenue, [desc("total_revenue"), *group_cols], n, rank_col)


def bottom_n_by_revenue(
    star: StarSchema, group_cols: Sequence[str], n: int
) -> DataFrame:
    """Return the bottom ``n`` groups by revenue, excluding those with no order lines."""
    return top_n(
        star.totals(group_cols, total_revenue="sales_amount"),
        ["total_revenue", *group_cols],
        n,
    )


def fewest_order_customers(star: StarSchema, n: int) -> DataFrame:
    """Return the ``n`` customers with the fewest distinct orders, excluding those with none."""
    order_counts = (
        star.sales("customer_key", "order_number", exact_repeats=False)
        .groupBy("customer_key")
        .agg(count_distinct("order_number").alias("total_orders"))
        .join(star.customers.select(*CUSTOMER_COLUMNS), "customer_key", "left")
    )
    return top_n(
        order_counts.select(*CUSTOMER_COLUMNS, "total_orders"),
        ["total_orders", "customer_key"],
        n,
    )


def top_products_per_country(star: StarSchema, n: int) -> DataFrame:
    """Rank the top ``n`` product names by revenue within each country and year."""
    group_cols = ("country", "order_year")
    revenue = (
        star.dated()
        .totals([*group_cols, "product_name"], total_revenue="sales_amount")
        .dropna(subset=["product_name", "total_revenue"])
    )
    sort_order = [desc("total_revenue"), "product_name"]
    ranked = top_n_per_group(revenue, group_cols, sort_order, n, "rank_products")
    return ranked.select(*group_cols, "rank_products", "product_name", "total_revenue")


def product_abc_classes(star: StarSchema) -> DataFrame:
    """Rank products with positive sales and assign ABC classes by preceding cumulative revenue."""
    product_sales = (
        star.totals(["product_key"], total_sales="sales_amount")
        .dropna()
        .where(col("total_sales") > 0)
    )
    ranked = add_running_totals(
        product_sales,
        [desc("total_sales"), "product_key"],
        "sales_rank",
        {"so_far": "total_sales"},
    )
    preceding_sales = widen_integer(col("so_far") - col("total_sales"))
    overall_sales = widen_integer(col("overall"))
    class_exprs = (
        when(preceding_sales * 100 < overall_sales * threshold, label)
        for label, threshold in ABC_PERCENTAGES.items()
    )
    return ranked.withColumn(
        "overall", ranked.agg(F.sum("total_sales")).scalar()
    ).select(
        "product_key",
        "total_sales",
        "sales_rank",
        (col("so_far") / col("overall")).alias("cumulative_share"),
        coalesce(*class_exprs).alias("abc_class"),
    )
