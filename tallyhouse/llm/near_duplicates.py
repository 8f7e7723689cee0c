"""Cluster near-duplicate documents using ProbMinHash, LSH banding and exact verification.

Two texts share an edge if the probability Jaccard similarity of their weighted word shingles meets
the threshold, and clusters are the connected components. Case and whitespace are ignored, as is
ASCII punctuation unless it stands alone. Blank texts match only if equal; null is treated as empty.

1. Exact duplicates collapse into one *node*, whose signature assigns it to one bucket per band.
2. A bucket's members are grouped into a *tile* keyed by its smallest node, the hub. A task compares
   the tile's texts and emits only their connectivity, so candidate pairs are never materialized.
3. A hub with too many members for one tile is split across several. Cross-tile pairs are verified
   in a second pass, except those that are already connected or provably below the threshold.

There are no false-positive edges and no cap on bucket size. With the default settings, LSH misses a
pair exactly at the threshold about once in 200,000 times, and more similar pairs far less often.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    substring,
    to_json,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm import blocks
from tallyhouse.llm.columns import fingerprint, sanitize_text, with_fields
from tallyhouse.llm.probminhash import Shingles
from tallyhouse.llm.workers import apply_text_udf
from tallyhouse.operators.components import connected_components, build_hub_edges
from tallyhouse.operators.joins import Lookup, join_lookups
from tallyhouse.operators.ordering import top_n_per_group
from tallyhouse.operators.shaping import unused_column_name
from tallyhouse.sources.scratch import materialize

# Computing signatures makes many passes over its arrays, so they should fit in the CPU cache.
_SIGNATURE_BLOCK_BYTES = 512 << 10


class DeduplicationSettings(NamedTuple):
    """Similarity, LSH and partitioning settings for deduplication.

    A tile holds about ``tile_texts`` texts or ``tile_bytes`` of text. Its size never affects results.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    weighting: str = "damped"
    bands: int = 32
    band_registers: int = 5
    tile_texts: int = 1024
    tile_bytes: int = 4 << 20

    @property
    def registers(self) -> int:
        return self.bands * self.band_registers

    @property
    def least_agreement(self) -> float:
        """Minimum matching registers for a candidate: five standard deviations below threshold."""
        expected = self.registers * self.threshold
        return expected - 5 * math.sqrt(expected * (1 - self.threshold))

    def shingles(self, texts: pa.Array) -> Shingles:
        return Shingles.of(texts, self.shingle_words, self.weighting)


def find_duplicate_clusters(
    docs: DataFrame, settings: DeduplicationSettings = DeduplicationSettings()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the smallest non-null id in its cluster."""
    cluster_lookup = Lookup.unique(
        materialize(_cluster_texts(docs, settings).drop("leads")), "fingerprint"
    )
    keyed_df = docs.select("doc_id", fingerprint(sanitize_text()).alias("fingerprint"))
    return join_lookups(materialize(keyed_df), cluster_lookup).drop("fingerprint")


def drop_near_duplicates(
    docs: DataFrame, settings: DeduplicationSettings = DeduplicationSettings()
) -> DataFrame:
    """Keep exactly one unchanged row per cluster, choosing one with the smallest ``doc_id``."""
    join_key = unused_column_name(docs, "_text")
    tiebreaker_col = unused_column_name(docs, "_rank")
    duplicate_keys = (
        _cluster_texts(docs, settings)
        .where(~col("leads"))
        .select("fingerprint")
        .toDF(join_key)
    )
    keyed_df = docs.withColumns(
        {
            join_key: fingerprint(sanitize_text()),
            tiebreaker_col: to_json(struct("*").dropFields("text")),
        }
    )
    order = col("doc_id").asc_nulls_last(), tiebreaker_col, col("text").isNull()
    deduplicated_df = top_n_per_group(keyed_df, [join_key], order, 1, tiebreaker_col)
    return deduplicated_df.join(materialize(duplicate_keys), join_key, "anti").drop(
        join_key, tiebreaker_col
    )


def _cluster_texts(docs: DataFrame, settings: DeduplicationSettings) -> DataFrame:
    """Return each distinct text's ``fingerprint``, ``class_id`` and representative flag ``leads``."""
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    texts = texts.withColumn("fingerprint", fingerprint(col("text")))
    nodes = materialize(_build_nodes(texts, settings))
    assignments = materialize(_assign_hub_tiles(nodes, settings))
    assigned_nodes = nodes.join(
        assignments.groupBy("node").agg(F.max("crowded").alias("crowded")), "node"
    )
    distinct_texts = texts.select("fingerprint", "text").dropDuplicates(["fingerprint"])
    candidates = materialize(assigned_nodes.join(distinct_texts, "fingerprint"))

    # A hub is replicated to each of its tiles, which makes it a hot key.
    tiles = join_lookups(
        assignments.select("node", "tile"), Lookup.unique(candidates, "node")
    )
    components = connected_components(
        _verify(tiles.withColumn("part", col("node")), settings)
    )
    split_hub_nodes = candidates.where("crowded")
    if not split_hub_nodes.isEmpty():
        edges = _verify(
            _assign_cross_component_tiles(split_hub_nodes, components, settings),
            settings,
        )
        components = connected_components(components.union(edges))
    return _assign_representatives(nodes, components)


def _build_nodes(texts: DataFrame, settings: DeduplicationSettings) -> DataFrame:
    """Build one node per distinct text. ``load`` is the tile capacity it uses, in bytes."""

    def compute_signatures(block: pa.Array) -> Sequence[pa.Array]:
        shingles = settings.shingles(block)
        rows = zip(shingles.signatures(settings.registers), np.diff(shingles.bounds))
        return [
            pa.array(
                (row.tobytes() if size else None for row, size in rows), pa.binary()
            )
        ]

    signature = apply_text_udf(
        texts.sparkSession,
        compute_signatures,
        "signature binary",
        _SIGNATURE_BLOCK_BYTES,
    )
    load = greatest(
        octet_length("text"), lit(settings.tile_bytes // settings.tile_texts)
    )
    return (
        with_fields(texts, signature)
        .groupBy("fingerprint", "signature", load.alias("load"))
        .agg(F.min("doc_id").alias("doc_id"))
        .withColumn("node", monotonically_increasing_id())
    )


def _assign_lsh_buckets(nodes: DataFrame, settings: DeduplicationSettings) -> DataFrame:
    band_bytes = 2 * settings.band_registers
    bucket_keys = [
        xxhash64(lit(band), substring("signature", band * band_bytes + 1, band_bytes))
        for band in range(settings.bands)
    ]
    return nodes.dropna(subset=["signature"]).withColumn(
        "bucket", explode(array(*bucket_keys))
    )


def _hash_slice_id(num_slices_col: str) -> Column:
    return pmod(xxhash64("node"), col(num_slices_col))


def _all_slice_ids(num_slices_col: str) -> Column:
    return sequence(lit(0).cast("bigint"), col(num_slices_col) - 1)


def _assign_hub_tiles(nodes: DataFrame, settings: DeduplicationSettings) -> DataFrame:
    """Assign each ``node`` to one ``tile`` of each of its hubs, and each hub to all its tiles."""
    loads = nodes.select("node", "load")
    members = materialize(
        build_hub_edges(_assign_lsh_buckets(nodes, settings), "node", "bucket").join(
            loads, "node"
        )
    )
    hubs = members.groupBy("hub").agg(
        ceil(F.sum("load") / settings.tile_bytes).alias("tiles")
    )
    split_hubs = Lookup.unique(materialize(hubs.where("tiles > 1")), "hub")
    members_with_counts = join_lookups(members, split_hubs).fillna(1, ["tiles"])
    assignments = members_with_counts.select(
        "node", "hub", "tiles", _hash_slice_id("tiles").alias("slice")
    ).union(hubs.select("hub", "hub", "tiles", explode(_all_slice_ids("tiles"))))
    tile = xxhash64("hub", "slice").alias("tile")
    return assignments.select("node", tile, (col("tiles") > 1).alias("crowded"))


def _assign_cross_component_tiles(
    nodes: DataFrame, components: DataFrame, settings: DeduplicationSettings
) -> DataFrame:
    """Assign tiles that pair each node outside a bucket's largest component with all its members.

    ``part`` is a node's current component. Nodes outside the largest are hash-partitioned into
    the rows of a grid and all bucket members into its columns, so a large cluster of near
    duplicates with a few unconnected nodes takes linear work.
    """
    component_nodes = (
        nodes.join(_find_isolated_nodes(nodes, settings), "node", "anti")
        .join(components, "node", "left")
        .select(
            "node",
            "load",
            "signature",
            "text",
            coalesce("component", "node").alias("part"),
        )
    )
    members = _assign_lsh_buckets(materialize(component_nodes), settings)
    grids = (
        members.groupBy("bucket", "part")
        .agg(F.sum("load").alias("load"))
        .groupBy("bucket")
        .agg(
            F.max(struct("load", "part"))["part"].alias("largest"),
            ceil((F.sum("load") - F.max("load")) / settings.tile_bytes).alias("rows"),
            ceil(F.sum("load") / settings.tile_bytes).alias("columns"),
        )
        .where("rows > 0")
    )
    column_tiles = transform(
        _all_slice_ids("rows"),
        lambda i: xxhash64("bucket", i, _hash_slice_id("columns")),
    )
    row_tiles = transform(
        _all_slice_ids("columns"),
        lambda j: xxhash64("bucket", _hash_slice_id("rows"), j),
    )
    tiles = when(col("part") == col("largest"), column_tiles).otherwise(
        array_union(column_tiles, row_tiles)
    )
    unresolved_members = join_lookups(
        members, Lookup.unique(materialize(grids), "bucket")
    ).where("rows > 0")
    return unresolved_members.withColumn("tile", explode(tiles))


def _find_isolated_nodes(
    nodes: DataFrame, settings: DeduplicationSettings
) -> DataFrame:
    """Find nodes with too much weight on unique shingles to be similar to any other node.

    This prunes, in linear time, buckets whose members share only a common passage.
    """

    def extract_shingles(block: pa.Array) -> Sequence[pa.Array]:
        hashes, weights, bounds = settings.shingles(block)
        shingles = pa.StructArray.from_arrays(
            [hashes.view(np.int64), weights], ["hash", "weight"]
        )
        return [blocks.to_list_array(bounds, shingles)]

    schema = "shingles array<struct<hash: bigint, weight: double>>"
    return (
        nodes.select(
            "node",
            inline(
                apply_text_udf(nodes.sparkSession, extract_shingles, schema).shingles
            ),
        )
        .groupBy("hash")
        .agg(
            count("*").alias("nodes"),
            F.min("node").alias("node"),
            F.min("weight").alias("own"),
        )
        .where("nodes = 1")
        .groupBy("node")
        .agg(F.sum("own").alias("own"))
        .where(col("own") > 1 - settings.threshold + 1e-6)
    )


def _verify(tiles: DataFrame, settings: DeduplicationSettings) -> DataFrame:
    """Return verified edges between components. Each tile emits fewer edges than it has members."""

    def find_edges(tile: pa.Table) -> pa.Table:
        component_ids = tile["part"].to_numpy()
        roots = _Tile(tile, settings).connect(component_ids)
        is_merged = roots != component_ids
        return pa.table(
            {"node": component_ids[is_merged], "component": roots[is_merged]}
        )

    members = tiles.select("tile", "part", "signature", "text")
    return (
        members.groupBy("tile")
        .applyInArrow(find_edges, "node bigint, component bigint")
        .distinct()
    )


class _Tile:
    """A group of texts compared with each other in a single task."""

    def __init__(self, rows: pa.Table, settings: DeduplicationSettings):
        signatures = np.frombuffer(b"".join(rows["signature"].to_pylist()), "<u2")
        self._settings = settings
        self._signatures = signatures.reshape(len(rows), settings.registers)
        self._shingles = settings.shingles(
            rows["text"].combine_chunks().cast(pa.string())
        )

    def connect(self, component_ids: np.ndarray) -> np.ndarray:
        """Return the smallest component id reachable from each member, by breadth-first search.

        A member is compared only with unvisited members.
        """
        roots = component_ids.copy()
        unvisited = np.argsort(component_ids)
        while len(unvisited):
            root = component_ids[unvisited[0]]
            is_connected = component_ids[unvisited] == root
            visited = list(unvisited[is_connected])
            unvisited = unvisited[~is_connected]
            for member in visited:
                if len(unvisited) and len(matches := self._similar(member, unvisited)):
                    is_connected = np.isin(
                        component_ids[unvisited], component_ids[matches]
                    )
                    visited.extend(unvisited[is_connected])
                    unvisited = unvisited[~is_connected]
            roots[visited] = root
        return roots

    def _similar(self, member: int, others: np.ndarray) -> np.ndarray:
        settings = self._settings
        register_matches = self._signatures[others] == self._signatures[member]
        has_min_agreement = (
            register_matches.sum(axis=1, dtype=np.uint16) >= settings.least_agreement
        )
        bands = register_matches[has_min_agreement].reshape(
            -1, settings.bands, settings.band_registers
        )
        candidates = others[has_min_agreement][bands.all(axis=2).any(axis=1)]
        if not len(candidates):
            return candidates
        return self._shingles.similar_to(member, candidates, settings.threshold)


def _assign_representatives(nodes: DataFrame, components: DataFrame) -> DataFrame:
    roots = components.select("component", "component").distinct()
    connected_nodes = nodes.select("node", "doc_id", "fingerprint").join(
        components.union(roots), "node"
    )
    connected_nodes = materialize(connected_nodes)
    sort_key = struct(col("doc_id").isNull().alias("no_id"), "doc_id", "fingerprint")
    representatives = connected_nodes.groupBy("component").agg(
        F.min(sort_key).alias("leader")
    )
    assignments = join_lookups(
        connected_nodes, Lookup.unique(representatives, "component")
    ).select("node", "leader")
    representative = coalesce("leader", sort_key)
    return nodes.join(assignments, "node", "left").select(
        "fingerprint",
        representative.doc_id.alias("class_id"),
        (representative.fingerprint == col("fingerprint")).alias("leads"),
    )
