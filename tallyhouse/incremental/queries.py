"""Trial runs of the merges: each applies a data folder's deliveries to a table in scratch space."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.incremental import merges, restatements
from tallyhouse.incremental.live import LiveWarehouse
from tallyhouse.operators.versions import upsert_by_key
from tallyhouse.plans import history
from tallyhouse.plans.silver import clean_sales
from tallyhouse.quality.profiles import profile_surrogate_keys
from tallyhouse.sources.inputs import (
    DEFAULT_AS_OF,
    read_deliveries,
    read_feed,
    read_input,
)
from tallyhouse.sources.schemas import DELIVERY_NO
from tallyhouse.sources.scratch import materialize, new_scratch_path
from tallyhouse.sources.warehouse import TemporaryWarehouse


def upsert_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all deliveries and return the cleaned customers with their source delivery numbers."""
    target = new_scratch_path(spark, "customers")
    return merges.upsert_customers(target, *read_feed(spark, folder, "crm_cust_info"))


def merge_product_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the product history after merging all new, backdated and corrected versions."""
    target = new_scratch_path(spark, "products")
    return merges.merge_product_versions(
        target, *read_feed(spark, folder, "crm_prd_info")
    )


def merge_sales_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned order lines after merging all new, late-arriving and corrected orders."""
    target = new_scratch_path(spark, "sales")
    return merges.merge_sales_deliveries(
        target, *read_feed(spark, folder, "crm_sales_details")
    )


def extend_customer_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's stable surrogate key and the delivery that introduced it."""
    target = new_scratch_path(spark, "customer-keys")
    return merges.extend_customer_keys(
        target, *read_feed(spark, folder, "crm_cust_info")
    )


def restate_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return the change in sales for each delivery and affected month."""
    target = new_scratch_path(spark, "monthly-sales")
    first_load, deliveries = read_feed(spark, folder, "crm_sales_details")
    return restatements.restate_monthly_sales(target, first_load, deliveries)


def refresh_gold_incrementally(spark: SparkSession, folder: str) -> DataFrame:
    """Propagate all deliveries to gold and profile the stored data by stable surrogate key."""
    warehouse = LiveWarehouse(spark, new_scratch_path(spark, "warehouse"))
    read_initial_load = partial(read_input, spark, folder)
    warehouse.catch_up(read_initial_load, read_deliveries(spark, folder), DEFAULT_AS_OF)
    return profile_surrogate_keys(partial(warehouse.table, "gold"))


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return each customer's version history, with sales totals per version."""
    first_load, deliveries = read_feed(spark, folder, "crm_cust_info")
    order_lines = upsert_by_key(
        *read_feed(spark, folder, "crm_sales_details"), "sls_ord_num", DELIVERY_NO
    )
    versions = history.build_customer_versions(
        merges.mark_as_initial_load(first_load).unionByName(deliveries)
    )
    warehouse = TemporaryWarehouse(spark)
    versions_with_sales = history.with_sales_totals(
        materialize(versions), clean_sales(order_lines)
    )
    warehouse.full_refresh("history", "customers", versions_with_sales)
    return warehouse.table("history", "customers")
