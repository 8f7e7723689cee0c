"""Warehouse storage: versioned Parquet tables registered in the Spark catalog.

Each load of a table writes a new folder, ``<root>/<layer>/<table>/<version>``, and readers use the
latest committed version. Replacing a table is therefore atomic and does not affect running
queries. Old versions can be listed, but deleting them is left to the warehouse owner.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, pmod, spark_partition_id, when, xxhash64

from tallyhouse.operators.joins import fits_broadcast
from tallyhouse.operators.shaping import conform_schema
from tallyhouse.operators.skew import find_hot_keys, salt_count
from tallyhouse.session import requires_shuffle
from tallyhouse.sources import files
from tallyhouse.sources.schemas import (
    BRONZE,
    LAYERS,
    REJECTED_LINE,
    to_ddl,
    get_denormalized_schema,
    quote_sql_literal,
)
from tallyhouse.sources.scratch import new_scratch_path

# A bronze table and its rejected lines are the two partitions of a single write.
_EXTRACT_LAYERS = ("bronze", "quarantine")

# Tables in these layers reference each other by keys that are only valid within one version.
_JOINTLY_VERSIONED_LAYERS = ("gold", "deduplicated", "master")

# Each file of order lines is sorted by date so that date filters can skip most Parquet pages.
_ORDER_DATE_COLUMNS = ("sls_order_dt", "order_date")

# Sorting this many order lines takes about 200 MB of memory per task.
_LINES_PER_FILE = 1_000_000

# Above this many shuffle partitions, a task buffers all its rows in memory before writing them.
_MAX_SHUFFLE_PARTITIONS = 200

# Table property that identifies which warehouse owns a catalog table.
_OWNER_PROPERTY = "'tallyhouse.root'"


class Warehouse:
    """Versioned tables for all layers, stored under one root folder.

    Each layer is a database in the catalog, such as ``gold``. Warehouses that share a catalog must
    each use a different ``prefix``. Only one load may write to a warehouse at a time.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = "") -> None:
        if not re.fullmatch(r"\w*", prefix, re.ASCII):
            raise ValueError(
                f"A prefix may hold only letters, digits and underscores: {prefix!r}"
            )
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.prefix = prefix

    def name(self, layer: str, table: str) -> str:
        """Return a table's qualified name in the catalog."""
        return f"{self.prefix}{layer}.{table}"

    def table(
        self,
        layer: str,
        table: str,
        version: str | None = None,
        described: bool = False,
    ) -> DataFrame:
        """Read a version of a table, by default the current one.

        Set ``described`` to include any denormalized dimension columns.
        """
        version = version or self.current_version(layer, table)
        if version is None:
            raise LookupError(f"{layer}.{table} has not been loaded into {self.root}")
        parent, _, folder = self._location(layer, table, version).rpartition("/")
        schema = (
            get_denormalized_schema(layer, table) if described else LAYERS[layer][table]
        )
        return files.read_parquet(
            self.spark, schema, *files.find(self.spark, parent, folder)
        )

    def current_version(self, layer: str, table: str) -> str | None:
        """Return the latest committed version of a table, or ``None`` if there is none.

        In a jointly versioned layer such as gold, every table must have committed that version.
        """
        tables = LAYERS[layer] if layer in _JOINTLY_VERSIONED_LAYERS else [table]
        committed = [
            set(files.list_committed_folders(self.spark, self._folder(layer, t)))
            for t in tables
        ]
        return max(set.intersection(*committed), default=None)

    def new_version(self, layer: str) -> str:
        """Return a version higher than any in the layer, including uncommitted ones."""
        if files.literally(self.root) != self.root:
            raise ValueError(
                f"Spark's catalog would take part of {self.root} for a wildcard."
            )
        return files.next_sequence_number(self.spark, f"{self.root}/{layer}", depth=2)

    def write(self, layer: str, table: str, version: str, df: DataFrame) -> int:
        """Write a version of a table and return its row count."""
        if _is_extract_table(layer, table):
            raise ValueError(f"{layer}.{table} can only be written by replace_extract.")
        conformed = conform_schema(df, get_denormalized_schema(layer, table))
        if date_columns := [
            name for name in _ORDER_DATE_COLUMNS if name in conformed.columns
        ]:
            conformed = _sort_in_bounded_partitions(conformed, date_columns)
        return files.write_parquet_with_counts(
            conformed, self._location(layer, table, version)
        )["rows"]

    def full_refresh(self, layer: str, table: str, df: DataFrame) -> int:
        """Replace the contents of an independently versioned table and return its row count."""
        row_count = self.write(layer, table, self.new_version(layer), df)
        self.register(layer, table)
        return row_count

    def replace_extract(self, table: str, lines: DataFrame) -> tuple[int, int]:
        """Replace a bronze table and its quarantine table in one pass over parsed lines.

        Lines with a ``reason`` are quarantined. Returns the accepted and rejected row counts.
        """
        is_rejected = col("reason").isNotNull()
        counts = files.write_parquet_with_counts(
            conform_schema(lines, {**BRONZE[table], **REJECTED_LINE}).withColumn(
                "layer", when(is_rejected, "quarantine").otherwise("bronze")
            ),
            f"{self._folder('bronze', table)}/{self.new_version('bronze')}",
            conditions={"rejected": is_rejected},
            partition_by=["layer"],
        )
        for layer in _EXTRACT_LAYERS:
            self.register(layer, table)
        return counts["rows"] - counts["rejected"], counts["rejected"]

    def register(self, layer: str, table: str) -> None:
        """Point a catalog table at its current version, creating it and its database if needed."""
        version = self.current_version(layer, table)
        if version is not None:
            self._bind_name(layer, table, version)

    def register_all(self) -> None:
        """Register every loaded table, for sessions without a persistent catalog."""
        for layer, tables in LAYERS.items():
            for table in tables:
                self.register(layer, table)

    def superseded(self) -> list[str]:
        """List the folders, committed or not, that are older than their table's current version."""
        stale_paths = set()
        for layer, tables in LAYERS.items():
            for table in tables:
                current = self.current_version(layer, table) or ""
                versions = files.find(self.spark, self._folder(layer, table), "[0-9]*")
                stale_paths.update(
                    path for path in versions if path.rpartition("/")[2] < current
                )
        return sorted(stale_paths)

    def _bind_name(self, layer: str, table: str, version: str) -> None:
        sql = self.spark.sql
        name = self.name(layer, table)
        location = (
            f"LOCATION {quote_sql_literal(self._location(layer, table, version))}"
        )
        if not self.spark.catalog.tableExists(name):
            database_location = quote_sql_literal(f"{self.root}/{layer}")
            sql(
                f"CREATE DATABASE IF NOT EXISTS {self.prefix}{layer} LOCATION {database_location}"
            )
            sql(
                f"CREATE TABLE {name} ({to_ddl(LAYERS[layer][table])}) USING parquet {location} "
                f"TBLPROPERTIES ({_OWNER_PROPERTY} = {quote_sql_literal(self.root)})"
            )
        elif (
            sql(f"SHOW TBLPROPERTIES {name} ({_OWNER_PROPERTY})").first()["value"]
            == self.root
        ):
            sql(f"ALTER TABLE {name} SET {location}")
        else:
            raise ValueError(
                f"{name} does not belong to {self.root}; choose another prefix."
            )

    def _folder(self, layer: str, table: str) -> str:
        return f"{self.root}/{'bronze' if _is_extract_table(layer, table) else layer}/{table}"

    def _location(self, layer: str, table: str, version: str) -> str:
        folder = f"{self._folder(layer, table)}/{version}"
        return f"{folder}/layer={layer}" if _is_extract_table(layer, table) else folder


class TemporaryWarehouse(Warehouse):
    """A warehouse in scratch space that registers tables as temporary views, so nothing persists.

    Gold views are unprefixed, such as ``fact_sales``; other views have a layer prefix, such as
    ``silver_crm_cust_info``. Publishing replaces any view of the same name in the session.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        super().__init__(spark, root or new_scratch_path(spark, "warehouse"))

    def name(self, layer: str, table: str) -> str:
        """Return a table's temporary view name."""
        return table if layer == "gold" else f"{layer}_{table}"

    def _bind_name(self, layer: str, table: str, version: str) -> None:
        self.table(layer, table, version).createOrReplaceTempView(
            self.name(layer, table)
        )


def _sort_in_bounded_partitions(df: DataFrame, date_columns: list[str]) -> DataFrame:
    """Sort by date within partitions that are no larger than a shuffle partition.

    Partitions read from compressed files can be many times larger, so they are repartitioned first.
    """
    if not fits_broadcast(df) and not requires_shuffle(df):
        df = _repartition_by_date(df, date_columns[0])
    return df.sortWithinPartitions(*date_columns)


def _repartition_by_date(df: DataFrame, date_column: str) -> DataFrame:
    """Repartition by date, keeping partition size bounded regardless of table size or skew.

    Uses range partitioning unless that needs too many partitions, in which case AQE splits a fixed
    number of partitions by size. AQE cannot split equal keys from one map task, so hot dates are
    salted. Both paths split a date by row hash, which is deterministic across task retries.
    """
    row_count = df.count()
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(cores, math.ceil(row_count / _LINES_PER_FILE))
    row_hash = xxhash64(*df.columns)
    if num_partitions <= _MAX_SHUFFLE_PARTITIONS:
        return df.repartitionByRange(
            num_partitions, date_column, spark_partition_id(), row_hash
        )
    num_salts = salt_count(
        date_column,
        find_hot_keys(df, [date_column], num_partitions, row_count)[date_column],
    )
    salted = df.withColumn("_salt", when(num_salts > 1, pmod(row_hash, num_salts)))
    return salted.hint("rebalance", _MAX_SHUFFLE_PARTITIONS, date_column, "_salt").drop(
        "_salt"
    )


def _is_extract_table(layer: str, table: str) -> bool:
    return layer in _EXTRACT_LAYERS and table in BRONZE
