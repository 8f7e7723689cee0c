"""Exploratory queries on the warehouse: dimension values and date ranges."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallyhouse.functions.arithmetic import int_avg
from tallyhouse.functions.dates import timestamp_ntz_literal, month_diff, year_diff
from tallyhouse.plans.star import Dimension


def distinct_values(dimension: Dimension, *attributes: str) -> DataFrame:
    """Return a dimension's distinct attribute combinations, sorted and including nulls."""
    return dimension.select(*attributes).distinct().orderBy(*attributes)


def order_date_range(order_lines: DataFrame, date_col: str = "order_date") -> DataFrame:
    """Return the first and last order dates and the number of month boundaries between them."""
    first_date = F.min(date_col)
    last_date = F.max(date_col)
    return order_lines.agg(
        first_date.alias("first_order"),
        last_date.alias("last_order"),
        month_diff(first_date, last_date).alias("month_length_order"),
    )


def customer_age_range(customers: DataFrame, as_of: datetime) -> DataFrame:
    """Return the earliest and latest ``birthdate`` and the ages reached in the ``as_of`` year."""
    earliest = F.min("birthdate")
    latest = F.max("birthdate")
    return customers.agg(
        earliest.alias("oldest_customer"),
        year_diff(earliest, timestamp_ntz_literal(as_of)).alias("oldest_age"),
        latest.alias("youngest_customer"),
        year_diff(latest, timestamp_ntz_literal(as_of)).alias("youngest_age"),
    )


def customers_by(customers: Dimension, attribute: str) -> DataFrame:
    """Count customers by ``attribute``, including those without orders."""
    return (
        customers.select(attribute)
        .groupBy(attribute)
        .agg(count("*").alias("total_customers"))
    )


def products_by(products: Dimension, attribute: str) -> DataFrame:
    """Return the count and average cost of current products by ``attribute``."""
    return (
        products.select(attribute, "cost")
        .groupBy(attribute)
        .agg(
            count("*").alias("total_products"),
            int_avg("cost").alias("avg_product_cost"),
        )
    )
