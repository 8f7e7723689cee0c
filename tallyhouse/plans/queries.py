"""Table queries that each take a Spark session and a warehouse or data folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.layers import open_layers


def table_scan(
    spark: SparkSession,
    folder: str,
    table: str = "gold.dim_products",
    order_by: Sequence[str] = ("product_number",),
) -> DataFrame:
    """Return any ``layer.table``, optionally sorted. Defaults to products by product number."""
    df = open_layers(spark, folder).table(table)
    return df.orderBy(*order_by, *df.columns) if order_by else df


def dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return CRM customers with a surrogate key and ERP country, birth date and gender."""
    return open_layers(spark, folder).gold("dim_customers")


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return current product versions with a surrogate key and category attributes."""
    return open_layers(spark, folder).gold("dim_products")


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return cleaned order lines with customer and product surrogate keys."""
    return open_layers(spark, folder).gold("fact_sales")


def report_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return age group, segment, recency, orders, spend and lifespan per customer with orders."""
    return open_layers(spark, folder).gold("report_customers")


def report_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return segment, recency, orders, customers, revenue and selling price per product sold."""
    return open_layers(spark, folder).gold("report_products")
