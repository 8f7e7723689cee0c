"""Trial runs of the loads: each loads a data folder into scratch space and returns the result."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import layers as jobs
from tallyhouse.jobs.load import Load, LoadError
from tallyhouse.operators.shaping import union_labelled
from tallyhouse.plans.layers import open_layers
from tallyhouse.quality import limits
from tallyhouse.quality.profiles import profile_tables
from tallyhouse.sources.extracts import find_rejected_lines
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.schemas import GOLD, SILVER
from tallyhouse.sources.warehouse import TemporaryWarehouse

_logger = logging.getLogger(__name__)


def _materialize_silver_table(
    spark: SparkSession, folder: str, table: str
) -> DataFrame:
    warehouse = TemporaryWarehouse(spark)
    warehouse.full_refresh("silver", table, open_layers(spark, folder).silver(table))
    return warehouse.table("silver", table)


def silver_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return each CRM customer's latest record, with names trimmed and codes expanded."""
    return _materialize_silver_table(spark, folder, "crm_cust_info")


def silver_products(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the product versions with split keys and rebuilt validity intervals."""
    return _materialize_silver_table(spark, folder, "crm_prd_info")


def silver_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the order lines with parsed dates and corrected amounts and prices."""
    return _materialize_silver_table(spark, folder, "crm_sales_details")


def silver_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the ERP demographics with validated birth dates and standardised genders."""
    return _materialize_silver_table(spark, folder, "erp_cust_az12")


def silver_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the ERP customer locations, with country codes expanded to names."""
    return _materialize_silver_table(spark, folder, "erp_loc_a101")


def silver_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the category lookup table with its load timestamp."""
    return _materialize_silver_table(spark, folder, "erp_px_cat_g1v2")


def load_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Load all six silver tables and return the load log, with a final row for the total."""
    source = open_layers(spark, folder)
    load = Load(TemporaryWarehouse(spark), source.as_of)
    jobs.load_silver(load, source.bronze)
    return load.log().select(
        "layer", "table_name", "status", "source_rows", "row_count", "seconds"
    )


def enforce_silver_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Load silver in strict mode and return each table's limit violation counts and load status."""
    source = open_layers(spark, folder)
    load = Load(TemporaryWarehouse(spark), source.as_of)
    try:
        jobs.load_silver(load, source.bronze, strict=True)
    except LoadError as error:
        if not isinstance(error.__cause__, limits.LimitError):
            raise
        _logger.warning("%s", error)
    violations = {
        table: limits.count_limit_violations(table, source.bronze(table), source.as_of)
        for table in SILVER
    }
    status_df = load.log().select("table_name", "status", "row_count")
    return union_labelled("table_name", violations).join(status_df, "table_name")


def publish_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the star schema and both reports, then read each table by name and profile it."""
    source = open_layers(spark, folder)
    warehouse = TemporaryWarehouse(spark)
    jobs.publish_gold(Load(warehouse, source.as_of), source.silver)
    return profile_tables(
        {table: spark.table(warehouse.name("gold", table)) for table in GOLD}
    )


def deduplicated_star(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the star schema with deduplicated dimensions and return its denormalised facts."""
    source = open_layers(spark, folder)
    warehouse = TemporaryWarehouse(spark)
    jobs.publish_deduplicated_star(Load(warehouse, source.as_of), source.silver)
    return warehouse.table("deduplicated", "fact_sales", described=True)


def master_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return one record per person, with orders, spend and segment across their ids."""
    source = open_layers(spark, folder)
    warehouse = TemporaryWarehouse(spark)
    jobs.publish_master_customers(Load(warehouse, source.as_of), source)
    return warehouse.table("master", "customers")


def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine and return the malformed raw CSV lines, each with its rejection reason."""
    warehouse = TemporaryWarehouse(spark)
    rejected_df = find_rejected_lines(read_input(spark, folder, "extract_lines"))
    warehouse.full_refresh("quarantine", "extract_lines", rejected_df)
    return warehouse.table("quarantine", "extract_lines")
