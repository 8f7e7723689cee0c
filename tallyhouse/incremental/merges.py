"""Incremental merges of deliveries into stored tables.

Every job takes a target folder, the raw initial load, and raw incremental rows with a
``delivery_no``. It writes the initial load if the target is empty, then applies pending deliveries
in order. Each delivery shuffles and writes only its own changes: existing rows are bucketed and
are not moved. Rerun a job to apply new deliveries or to resume after an interruption.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.functions.text import match_key, null_safe_key
from tallyhouse.operators.joins import anti_join
from tallyhouse.operators.ordering import surrogate_key
from tallyhouse.operators.shaping import split_composite_key
from tallyhouse.plans.silver import (
    PRODUCT_KEY_PARTS,
    clean_customers,
    clean_sales,
    close_product_versions,
    standardize_products,
)
from tallyhouse.sources.batches import BatchedTable, build_replacement_batch
from tallyhouse.sources.schemas import BRONZE, CLEANED, DELIVERY_NO
from tallyhouse.sources.scratch import materialize

CUSTOMERS_SCHEMA = {**CLEANED["crm_cust_info"], DELIVERY_NO: "int"}
ORDER_LINES_SCHEMA = {**CLEANED["crm_sales_details"], DELIVERY_NO: "int"}
PRODUCT_VERSIONS_SCHEMA = {
    **BRONZE["crm_prd_info"],
    "prd_end_dt": "date",
    "filed_as": "string",
}
PRODUCT_IDS_SCHEMA = {"prd_id": "bigint", "prd_key": "string"}
CUSTOMER_KEYS_SCHEMA = {
    "customer_id": "bigint",
    "customer_key": "bigint",
    DELIVERY_NO: "int",
}

# Reads merge all change batches since the last full snapshot, so compact once this many accumulate.
COMPACT_AFTER = 32


def iter_deliveries(deliveries: DataFrame) -> Iterator[tuple[int, DataFrame]]:
    """Yield each delivery's number and rows, oldest first. Only the numbers are collected."""
    for delivery_no in sorted(
        row[0] for row in deliveries.select(DELIVERY_NO).distinct().collect()
    ):
        yield delivery_no, deliveries.where(col(DELIVERY_NO) == delivery_no)


def mark_as_initial_load(df: DataFrame) -> DataFrame:
    """Mark rows as part of the initial load by setting a null delivery number."""
    return df.withColumn(DELIVERY_NO, lit(None).cast("int"))


def _apply_pending_deliveries(
    table: BatchedTable,
    deliveries: DataFrame,
    build_changes: Callable[[DataFrame], DataFrame] = lambda delivery: delivery,
) -> DataFrame:
    for delivery_no, delivery in iter_deliveries(deliveries):
        table.apply(delivery_no, partial(build_changes, delivery))
    table.compact(COMPACT_AFTER)
    return table.read()


def customers_table(spark: SparkSession, target: str) -> BatchedTable:
    """Return the customers table, which holds one cleaned record per customer."""
    return BatchedTable(spark, target, CUSTOMERS_SCHEMA, key="cst_id")


def winning_records(customers: BatchedTable, delivery: DataFrame) -> DataFrame:
    """Return a delivery's cleaned records, excluding any older than the stored record."""
    stored_df = customers.read("cst_id", "cst_create_date", only=delivery).toDF(
        "cst_id", "_stored"
    )
    incoming_date = col("cst_create_date")
    stored_date = col("_stored")
    is_current = stored_date.isNull() | (incoming_date >= stored_date)
    return clean_customers(delivery).join(stored_df, "cst_id", "left").where(is_current)


def upsert_customers(
    target: str, first_load: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Upsert one cleaned record per customer, replacing the stored record unless it is newer."""
    table = customers_table(first_load.sparkSession, target)
    table.start(lambda: mark_as_initial_load(clean_customers(first_load)))
    return _apply_pending_deliveries(table, deliveries, partial(winning_records, table))


class ProductHistory:
    """Product versions and their validity intervals, stored by product number under ``target``.

    A delivery rebuilds intervals only for the affected products: those it contains, and those its
    ``prd_id`` values previously belonged to, which are tracked in a second table.
    """

    def __init__(self, spark: SparkSession, target: str) -> None:
        self.versions = BatchedTable(
            spark, f"{target}/versions", PRODUCT_VERSIONS_SCHEMA, key="filed_as"
        )
        self.ids = BatchedTable(
            spark, f"{target}/ids", PRODUCT_IDS_SCHEMA, key="prd_id"
        )

    def start(self, first_load: DataFrame) -> None:
        """Write the initial load if it has not been written yet."""
        self.versions.start(lambda: close_product_versions(_filed(first_load)))
        self.ids.start(lambda: first_load.dropna(subset=["prd_id"]))

    def touched(self, delivery_no: int, delivery: DataFrame) -> DataFrame:
        """Return the ``filed_as`` keys a delivery affects, whether or not it has been applied."""
        previous_keys = self.ids.after(delivery_no - 1).read("prd_key", only=delivery)
        keys = _filed(delivery.select("prd_key").union(previous_keys))
        return materialize(keys.select("filed_as").distinct())

    def apply(
        self,
        delivery_no: int,
        delivery: DataFrame,
        affected_keys: DataFrame | None = None,
    ) -> None:
        """Merge a delivery if it has not been applied yet."""

        def rebuild_histories() -> DataFrame:
            keys = (
                self.touched(delivery_no, delivery)
                if affected_keys is None
                else affected_keys
            )
            stored_df = self.versions.read(only=keys).drop("prd_end_dt")
            incoming_df = _filed(delivery).select(*stored_df.columns)
            merged_df = anti_join(stored_df, incoming_df, "prd_id").union(incoming_df)
            return build_replacement_batch(keys, close_product_versions(merged_df))

        self.versions.apply(delivery_no, rebuild_histories)
        self.ids.apply(delivery_no, lambda: delivery.dropna(subset=["prd_id"]))


def _filed(versions: DataFrame) -> DataFrame:
    keyed_df = split_composite_key(
        versions, "prd_key", {"filed_as": PRODUCT_KEY_PARTS["prd_key"]}
    )
    return keyed_df.withColumn("filed_as", null_safe_key(match_key("filed_as")))


def merge_product_versions(
    target: str, first_load: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Upsert product versions by ``prd_id`` and return the standardised product history."""
    history = ProductHistory(first_load.sparkSession, target)
    history.start(first_load)
    for delivery_no, delivery in iter_deliveries(deliveries):
        history.apply(delivery_no, delivery)
    for table in history.versions, history.ids:
        table.compact(COMPACT_AFTER)
    return standardize_products(history.versions.read())


def order_lines_table(spark: SparkSession, target: str) -> BatchedTable:
    """Return the order lines table, keyed by order number because orders are delivered in full."""
    return BatchedTable(spark, target, ORDER_LINES_SCHEMA, key="sls_ord_num")


def merge_sales_deliveries(
    target: str, first_load: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Merge cleaned order lines, replacing all stored lines of each incoming order."""
    table = order_lines_table(first_load.sparkSession, target)
    table.start(lambda: mark_as_initial_load(clean_sales(first_load)))
    return _apply_pending_deliveries(table, clean_sales(deliveries))


def extend_customer_keys(
    target: str, first_load: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Maintain an append-only mapping from customer ids to surrogate keys.

    Unlike the customer dimension's keys, these are stable, so stored facts stay valid.
    """
    table = BatchedTable(
        first_load.sparkSession, target, CUSTOMER_KEYS_SCHEMA, key="customer_id"
    )

    def get_distinct_ids(df: DataFrame) -> DataFrame:
        customer_ids = df.select(col("cst_id").alias("customer_id"), DELIVERY_NO)
        return customer_ids.dropna(subset=["customer_id"]).distinct()

    def assign_new_keys(delivery: DataFrame) -> DataFrame:
        existing_ids = table.read("customer_id", only=get_distinct_ids(delivery))
        new_ids = get_distinct_ids(delivery).join(
            existing_ids, "customer_id", "left_anti"
        )
        return surrogate_key(
            new_ids, ["customer_id"], "customer_key", after=table.stored().count()
        )

    initial_ids = get_distinct_ids(mark_as_initial_load(first_load))
    table.start(lambda: surrogate_key(initial_ids, ["customer_id"], "customer_key"))
    return _apply_pending_deliveries(table, deliveries, assign_new_keys)
