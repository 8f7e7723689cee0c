"""Full-refresh jobs for each layer and for the whole warehouse."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import cache, partial

from pyspark.sql import DataFrame

from tallyhouse.jobs.load import LoadCounts, Load
from tallyhouse.matching.identity import cluster_identities
from tallyhouse.matching.master import build_master_records
from tallyhouse.plans import reports
from tallyhouse.plans.gold import build_deduplicated_star
from tallyhouse.plans.layers import DerivedLayers, Layers, StoredLayers, TableReader
from tallyhouse.plans.silver import build_silver_table
from tallyhouse.plans.star import stored_star
from tallyhouse.quality.limits import enforce_limits
from tallyhouse.sources.extracts import (
    EXTRACT_FILES,
    fail_on_rejected,
    find_extracts,
    read_extract,
)
from tallyhouse.sources.schemas import BRONZE, GOLD, MASTER, get_denormalized_schema
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Warehouse

_REPORTS = {
    "report_customers": reports.report_customers,
    "report_products": reports.report_products,
}


def ingest_extract(
    warehouse: Warehouse,
    table: str,
    source: str,
    patterns: Mapping[str, str] = EXTRACT_FILES,
    strict: bool = False,
) -> LoadCounts:
    """Overwrite one bronze table with the raw values from its CSV files under ``source``.

    Malformed lines go to the table of the same name in the quarantine layer; with ``strict``
    they fail the load instead.
    """
    paths = find_extracts(warehouse.spark, source, patterns[table])
    extract_df = read_extract(warehouse.spark, BRONZE[table], *paths)
    if strict:
        extract_df = fail_on_rejected(extract_df)
    row_count, rejected_count = warehouse.replace_extract(table, extract_df)
    return LoadCounts(row_count, row_count + rejected_count, rejected_count)


def load_bronze(
    load: Load,
    source: str,
    patterns: Mapping[str, str] = EXTRACT_FILES,
    strict: bool = False,
) -> None:
    """Overwrite the six bronze tables with the extracts matching ``patterns`` under ``source``."""
    ingest = partial(
        ingest_extract, load.warehouse, source=source, patterns=patterns, strict=strict
    )
    load.run_layer("bronze", ingest)


def load_silver(
    load: Load, read_bronze: TableReader | None = None, strict: bool = False
) -> None:
    """Overwrite the six silver tables with cleaned rows, adding the run timestamp.

    Source tables are read by name with ``read_bronze``, which defaults to the warehouse's bronze
    layer. With ``strict``, a table with overlong text or an invalid date fails before any of its
    rows are written.
    """
    read_bronze = read_bronze or StoredLayers(load.warehouse).bronze

    def load_table(table: str) -> LoadCounts:
        raw_df = read_bronze(table)
        if strict:
            enforce_limits(table, raw_df, load.as_of)
        row_count = load.warehouse.full_refresh(
            "silver", table, build_silver_table(table, raw_df, load.as_of)
        )
        return LoadCounts(row_count, source_rows=raw_df.count())

    load.run_layer("silver", load_table)


def publish_gold(load: Load, read_silver: TableReader | None = None) -> None:
    """Rebuild both dimensions, the fact table and both reports, and register them in the catalog.

    Surrogate keys change whenever the sources do, so all five tables are rebuilt as one version,
    and none is registered until all are written. Source tables are read by name with
    ``read_silver``, which defaults to the warehouse's silver layer.
    """
    stored = StoredLayers(load.warehouse)
    derived = DerivedLayers(stored.bronze, load.as_of, read_silver or stored.silver)
    # Share one star schema between both reports, so the fact table is scanned for hot keys once.
    get_star = cache(stored_star)

    def build_table(
        table: str, read_staged: TableReader, row_counts: Mapping[str, int]
    ) -> DataFrame:
        report = _REPORTS.get(table)
        return (
            report(get_star(read_staged, row_counts["fact_sales"]), load.as_of)
            if report
            else derived.gold(table)
        )

    load.publish("gold", build_table)


def publish_deduplicated_star(
    load: Load, read_silver: TableReader | None = None
) -> None:
    """Publish a second star schema, with dimensions deduplicated by customer id and product number.

    Its fact table has exactly one row per order line, so its totals match silver. The joins that
    look up each line's surrogate keys also add its denormalised dimension columns.
    """
    star = build_deduplicated_star(read_silver or StoredLayers(load.warehouse).silver)
    builders = {
        "dim_customers": star.customers.select,
        "dim_products": star.products.select,
        "fact_sales": star.sales,
    }
    layer = "deduplicated"
    load.publish(
        layer, lambda table, *_: builders[table](*get_denormalized_schema(layer, table))
    )


def publish_master_customers(load: Load, source: Layers | None = None) -> None:
    """Publish the mapping from customer id to resolved person, and one master record per person."""
    source = source or StoredLayers(load.warehouse)
    customers = materialize(source.customers.select(*list(GOLD["dim_customers"])[1:]))

    def build_table(
        table: str, read_staged: TableReader, _: Mapping[str, int]
    ) -> DataFrame:
        if table == "accounts":
            return cluster_identities(customers).toDF(*MASTER["accounts"])
        return build_master_records(
            read_staged("accounts"), customers, source.silver("crm_sales_details")
        )

    load.publish("master", build_table)


def refresh_warehouse(
    source: str,
    warehouse: Warehouse,
    as_of: datetime | None = None,
    load_id: str | None = None,
    patterns: Mapping[str, str] = EXTRACT_FILES,
    strict: bool = False,
) -> DataFrame:
    """Rebuild bronze, silver and gold from the CSV extracts in ``source``, and return the load log.

    Raises :class:`~tallyhouse.jobs.load.LoadError` at the first table that fails. Reruns are
    idempotent; reusing the same ``load_id`` also skips completed bronze and silver tables.
    """
    load = Load(warehouse, as_of, load_id)
    load_bronze(load, source, patterns, strict)
    load_silver(load, strict=strict)
    publish_gold(load)
    return load.log()
