"""Connected components for clustering rows that are transitively linked by shared values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, least, when

from tallyhouse.operators.joins import Lookup, join_lookups
from tallyhouse.sources.scratch import materialize


def build_hub_edges(
    df: DataFrame, node_col: str, value_col: str, having: Column | None = None
) -> DataFrame:
    """Build distinct edges from each node to the ``hub`` (minimum node) of each of its values.

    Nodes that share a value form a star rather than a clique, so the edge count stays linear even
    when millions of nodes share one value. Null values produce no edges, nor do values whose rows
    fail the aggregate condition ``having``.
    """
    df = df.dropna(subset=[value_col])
    link_condition = F.min(node_col) < F.max(node_col)
    if having is not None:
        link_condition &= having
    hubs = (
        df.groupBy(value_col)
        .agg(F.min(node_col).alias("hub"), link_condition.alias("_links"))
        .where("_links")
        .drop("_links")
    )
    joined = join_lookups(
        df.select(node_col, value_col), Lookup.unique(materialize(hubs), value_col)
    )
    return joined.where(col(node_col) != col("hub")).select(node_col, "hub").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with the minimum node of its ``component``.

    The minimum node of each component is omitted from the result. Implements the connect, shortcut
    and alter scheme of Liu and Tarjan ("Simple Concurrent Labeling Algorithms for Connected
    Components", 2019). The edge count never grows, and each iteration roughly halves path lengths.
    """
    edges = materialize(_orient_edges(edges, *map(col, edges.columns)))
    changed = True
    while changed:
        observation = Observation()
        moved_count = count_if("moved").alias("edges")
        edges = materialize(
            _compress_paths(edges).observe(observation, moved_count).drop("moved")
        )
        changed = observation.get["edges"] > 0
    return edges.select(col("high").alias("node"), col("low").alias("component"))


def _orient_edges(
    df: DataFrame, src: Column, dst: Column, *extra_cols: Column
) -> DataFrame:
    endpoints = least(src, dst).alias("low"), greatest(src, dst).alias("high")
    return df.where(src != dst).select(*endpoints, *extra_cols)


def _compress_paths(edges: DataFrame) -> DataFrame:
    """Point each node at its grandparent and redirect all other edges to their endpoints' parents.

    A node's parent is its smallest neighbour, or the node itself if no neighbour is smaller.
    """
    parents = edges.groupBy("high").agg(F.min("low"))
    joined = join_lookups(
        edges,
        Lookup.unique(parents.toDF("high", "high_parent"), "high"),
        Lookup.unique(parents.toDF("low", "low_parent"), "low"),
    )
    is_parent_edge = col("low") == col("high_parent")
    updated_edges = _orient_edges(
        joined,
        coalesce("low_parent", "low"),
        when(is_parent_edge, col("high")).otherwise(col("high_parent")),
        (~is_parent_edge | col("low_parent").isNotNull()).alias("moved"),
    )
    return updated_edges.groupBy("low", "high").agg(F.max("moved").alias("moved"))
