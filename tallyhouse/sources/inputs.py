"""Read source tables from a data folder containing one ``<table>.parquet`` per table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.files import read_parquet
from tallyhouse.sources.schemas import INPUTS

# Default as-of timestamp for queries on a data folder. It is fixed so that ages, recency and load
# timestamps are reproducible across runs.
DEFAULT_AS_OF = datetime(2026, 2, 1, 12, 0, 0)

# Maps each source table to the table that holds its incremental deliveries.
DELIVERY_TABLES = {
    "crm_cust_info": "crm_cust_delta",
    "crm_prd_info": "crm_prd_delta",
    "crm_sales_details": "crm_sales_delta",
}


def read_input(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one table from a data folder with its declared schema."""
    return read_parquet(spark, INPUTS[table], f"{folder}/{table}.parquet")


def read_feed(
    spark: SparkSession, folder: str, table: str
) -> tuple[DataFrame, DataFrame]:
    """Read a source table's initial load and its incremental deliveries."""
    return read_input(spark, folder, table), read_input(
        spark, folder, DELIVERY_TABLES[table]
    )


def read_deliveries(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read all incremental deliveries, keyed by source table."""
    return {
        table: read_input(spark, folder, delta)
        for table, delta in DELIVERY_TABLES.items()
    }
