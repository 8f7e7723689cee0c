"""Key business metrics and revenue breakdowns by any star schema attribute."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, zeroifnull

from tallyhouse.functions.arithmetic import int_div, percent_label
from tallyhouse.operators.shaping import union_all
from tallyhouse.plans.star import Dimension, StarSchema
from tallyhouse.sources.scratch import materialize

# Display labels for the key metrics.
KEY_METRICS = {
    "total_sales": "Total Sales",
    "total_quantity": "Total Quantity",
    "average_price": "Average Price",
    "total_orders": "Total Nr. Orders",
    "total_products": "Total Nr. Products",
    "total_customers": "Total Nr. Customers",
    "ordering_customers": "Total Nr. Customers Have Ordered",
}


def fact_measures(star: StarSchema, *measure_names: str) -> DataFrame:
    """Return one row with any of total sales, quantity, average price and ordering customers."""
    totals = star.sums_and_customers(
        [], total_sales="sales_amount", total_quantity="quantity", **price_sums()
    )
    derived_measures = {
        "average_price": average_price(),
        "ordering_customers": col("customers"),
    }
    return totals.withColumns(derived_measures).select(*measure_names)


def price_sums() -> dict[str, Column]:
    """Return the expressions to sum over order lines for :func:`average_price`."""
    return {"prices": col("price"), "priced": col("price").isNotNull().cast("int")}


def average_price() -> Column:
    """Compute the truncated mean price from the aggregated :func:`price_sums` columns."""
    return int_div(col("prices"), col("priced"))


def total_orders(star: StarSchema) -> DataFrame:
    """Return the distinct order count as one row. Joins cannot affect it, so they are skipped."""
    return star.lines.agg(count_distinct("order_number").alias("total_orders"))


def count_ordering_customers(star: StarSchema) -> DataFrame:
    """Return one row with the number of customer keys that have at least one order line."""
    key_counts = star.customers.with_key_count(
        star.lines.select(star.customers.link).distinct()
    )
    return key_counts.agg(zeroifnull(F.sum("keys")).alias("ordering_customers"))


def count_dimension_rows(dimension: Dimension, output_col: str) -> DataFrame:
    """Return one row with a dimension's row count, which is also its key count."""
    return dimension.size().toDF(output_col)


def key_metrics(star: StarSchema) -> DataFrame:
    """Return the seven key metrics, one per row."""
    metric_dfs = (
        fact_measures(
            star, "total_sales", "total_quantity", "average_price", "ordering_customers"
        ),
        total_orders(star),
        count_dimension_rows(star.products, "total_products"),
        count_dimension_rows(star.customers, "total_customers"),
    )
    return union_all(
        df.withColumnsRenamed(KEY_METRICS).unpivot(
            [], None, "measure_name", "measure_value"
        )
        for df in metric_dfs
    )


def revenue_by(
    star: StarSchema, group_cols: Sequence[str], output_col: str = "total_revenue"
) -> DataFrame:
    """Return revenue for each group that has sales, highest first."""
    return star.totals(group_cols, **{output_col: "sales_amount"}).orderBy(
        desc(output_col), *group_cols
    )


def sales_and_units_by(star: StarSchema, group_cols: Sequence[str]) -> DataFrame:
    """Return ``total_sales`` and ``sold_items`` per group, sorted by sales descending."""
    totals = star.totals(group_cols, total_sales="sales_amount", sold_items="quantity")
    return totals.orderBy(desc("total_sales"), *group_cols)


def sales_breakdown(star: StarSchema, group_cols: Sequence[str]) -> DataFrame:
    """Return the order line count, distinct customer count and total sales per group."""
    return (
        star.sales(*group_cols, "customer_key", "sales_amount")
        .groupBy(*group_cols)
        .agg(
            count("*").alias("line_count"),
            count_distinct("customer_key").alias("total_customers"),
            F.sum("sales_amount").alias("total_sales"),
        )
    )


def share_of_sales(star: StarSchema, attribute: str) -> DataFrame:
    """Compute the share of overall sales by an attribute such as category or country."""
    totals = materialize(star.totals([attribute], total_sales="sales_amount"))
    percentage = percent_label(col("total_sales"), col("overall_sales"))
    return (
        totals.withColumn("overall_sales", totals.agg(F.sum("total_sales")).scalar())
        .withColumn("percentage_of_total", percentage)
        .orderBy(desc("total_sales"), attribute)
    )
