"""Audit log of per-table results for every load attempt, stored alongside the warehouse layers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tallyhouse.sources import files
from tallyhouse.sources.schemas import Schema
from tallyhouse.sources.warehouse import Warehouse

# The table name used for a layer's summary entry.
TOTAL = "total"

LOG_SCHEMA: Schema = {
    "entry_no": "bigint",
    "load_id": "string",
    "attempt": "int",
    "as_of": "timestamp_ntz",
    "layer": "string",
    "table_name": "string",
    "status": "string",
    "source_rows": "bigint",
    "row_count": "bigint",
    "rejected_count": "bigint",
    "seconds": "double",
    "error": "string",
}


def _folder(warehouse: Warehouse) -> str:
    return f"{warehouse.root}/load_log"


def has_log(warehouse: Warehouse) -> bool:
    """Return whether any load has been logged for the warehouse."""
    return bool(files.find(warehouse.spark, warehouse.root, "load_log"))


def append_log(warehouse: Warehouse, entries: Sequence[Mapping[str, object]]) -> None:
    """Append entries under the next ``entry_no``. Missing columns are set to null."""
    entry_no = files.next_sequence_number(warehouse.spark, _folder(warehouse))
    numbered_entries = [{**entry, "entry_no": int(entry_no)} for entry in entries]
    rows = [[entry.get(name) for name in LOG_SCHEMA] for entry in numbered_entries]
    files.write_parquet(
        files.create_small_dataframe(warehouse.spark, LOG_SCHEMA, rows),
        f"{_folder(warehouse)}/{entry_no}",
    )


def read_log(warehouse: Warehouse) -> DataFrame:
    """Read the log entries for all loads."""
    folder = _folder(warehouse)
    paths = [
        f"{folder}/{name}"
        for name in files.list_committed_folders(warehouse.spark, folder)
    ]
    return files.read_parquet(warehouse.spark, LOG_SCHEMA, *paths)
