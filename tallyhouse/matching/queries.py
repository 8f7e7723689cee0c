"""Duplicate customer queries that take a Spark session and a warehouse or data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from tallyhouse.matching.identity import cluster_identities
from tallyhouse.plans.gold import with_demographics
from tallyhouse.plans.layers import open_layers

_PERSON_COLUMNS = ("first_name", "last_name", "birthdate", "country", "gender")


def customer_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster customer ids transitively linked by customer number, or by name and birth date."""
    silver = open_layers(spark, folder).silver
    return cluster_identities(
        with_demographics(silver("crm_cust_info"), silver("erp_cust_az12"))
    )
