"""Deterministic identity resolution: cluster customer ids linked by exact matches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, count, explode, lit, when

from tallyhouse.functions.text import match_key
from tallyhouse.operators.components import connected_components, build_hub_edges
from tallyhouse.operators.joins import Lookup, join_lookups
from tallyhouse.sources.scratch import materialize


def cluster_identities(customers: DataFrame) -> DataFrame:
    """Cluster ids transitively linked by a shared customer number, or by name and birth date.

    ``customers`` has the customer dimension's schema. Case and trailing spaces are ignored, and
    null or empty values never match. Every id gets the smallest id in its cluster as
    ``cluster_id``, and the number of ids in the cluster as ``cluster_size``.
    """
    normalized = materialize(
        customers.select(
            "customer_id",
            match_key("customer_number").alias("number"),
            match_key("first_name").alias("first"),
            match_key("last_name").alias("last"),
            "birthdate",
        )
    )
    is_complete = (
        (col("first") != "") & (col("last") != "") & col("birthdate").isNotNull()
    )
    match_keys = array(
        when(col("number") != "", array("number")),
        when(is_complete, array("first", "last", col("birthdate").cast("string"))),
    )
    edges = build_hub_edges(
        normalized.select("customer_id", explode(match_keys).alias("clue")),
        "customer_id",
        "clue",
    )
    non_root_members = connected_components(edges).toDF("customer_id", "cluster_id")
    sizes = non_root_members.groupBy("cluster_id").agg(
        (count("*") + 1).alias("cluster_size")
    )
    clustered = (
        normalized.select("customer_id")
        .distinct()
        .join(non_root_members, "customer_id", "left")
        .withColumn("cluster_id", coalesce("cluster_id", "customer_id"))
    )
    return join_lookups(clustered, Lookup.unique(sizes, "cluster_id")).select(
        "customer_id",
        "cluster_id",
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )
