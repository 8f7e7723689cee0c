"""Resumable, fail-fast load execution with per-table timing and logging."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Mapping
from datetime import datetime
from functools import partial
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.sources.load_log import TOTAL, append_log, has_log, read_log
from tallyhouse.sources.schemas import LAYERS
from tallyhouse.sources.warehouse import Warehouse

_logger = logging.getLogger(__name__)


class LoadError(RuntimeError):
    """Raised when a table fails to load. The original error is logged and chained as the cause."""


class LoadCounts(NamedTuple):
    """Row counts for a table load: rows written and, where known, rows read and rejected."""

    row_count: int | None = None
    source_rows: int | None = None
    rejected_count: int | None = None


def _sum_counts(counts: list[LoadCounts]) -> LoadCounts:
    return LoadCounts(
        *(None if None in values else sum(values) for values in zip(*counts))
    )


class Load:
    """A single attempt at a warehouse load, with a run timestamp that defaults to now.

    Reusing an earlier ``load_id`` resumes that load: the attempt reads the load log, keeps the
    tables already completed and reuses the original run timestamp. Without an id, everything
    is loaded from scratch.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        as_of: datetime | None = None,
        load_id: str | None = None,
    ) -> None:
        self.warehouse = warehouse
        self.load_id = load_id or uuid4().hex
        prior_entries = self.log().collect() if load_id and has_log(warehouse) else []
        if prior_entries and as_of and as_of != prior_entries[0].as_of:
            raise ValueError(
                f"Load {load_id} was begun as of {prior_entries[0].as_of}, not {as_of}."
            )
        self.as_of = (
            prior_entries[0].as_of if prior_entries else as_of or datetime.now()
        )
        self.attempt = max((entry.attempt for entry in prior_entries), default=0) + 1
        self._finished = {
            (entry.layer, entry.table_name): LoadCounts(
                *(entry[name] for name in LoadCounts._fields)
            )
            for entry in prior_entries
            if entry.status == "loaded"
        }
        self._unsaved: list[dict[str, object]] = []
        if self._finished:
            warehouse.register_all()

    def run_layer(
        self,
        layer: str,
        load_table: Callable[[str], LoadCounts],
        keep_finished: bool = True,
    ) -> None:
        """Call ``load_table`` for each table of a layer in order, logging each and the layer total.

        After a failure the remaining tables are logged as skipped and :class:`LoadError` is raised.
        """
        pending_tables = list(LAYERS[layer])
        table_counts = []
        start_time = time.perf_counter()
        try:
            while pending_tables:
                table_counts.append(
                    self._run_table(
                        layer, pending_tables.pop(0), load_table, keep_finished
                    )
                )
        except LoadError:
            for table in pending_tables:
                self._note(layer, table, "skipped")
            self._note(layer, TOTAL, "failed", start_time)
            raise
        else:
            self._note(layer, TOTAL, "loaded", start_time, _sum_counts(table_counts))
        finally:
            self._save()

    def publish(
        self,
        layer: str,
        build_table: Callable[
            [str, Callable[[str], DataFrame], Mapping[str, int]], DataFrame
        ],
    ) -> None:
        """Stage a layer's tables as one new version, and register them only once all are written.

        ``build_table`` receives the table name, a reader for the tables staged so far, and
        their row counts.
        """
        warehouse = self.warehouse
        version = warehouse.new_version(layer)
        read_staged = partial(warehouse.table, layer, version=version)
        row_counts: dict[str, int] = {}

        def load_table(table: str) -> LoadCounts:
            row_counts[table] = warehouse.write(
                layer, table, version, build_table(table, read_staged, row_counts)
            )
            return LoadCounts(row_counts[table])

        self.run_layer(layer, load_table, keep_finished=False)
        for table in LAYERS[layer]:
            warehouse.register(layer, table)

    def log(self) -> DataFrame:
        """Return the persisted log entries for all attempts at this load."""
        return read_log(self.warehouse).where(col("load_id") == self.load_id)

    def _run_table(
        self,
        layer: str,
        table: str,
        load_table: Callable[[str], LoadCounts],
        keep_finished: bool,
    ) -> LoadCounts:
        if keep_finished and (layer, table) in self._finished:
            counts = self._finished[layer, table]
            self._note(layer, table, "kept", counts=counts)
            return counts
        self._save()
        start_time = time.perf_counter()
        try:
            counts = load_table(table)
        except Exception as error:
            message = f"{type(error).__name__}: {error}".splitlines()[0]
            self._note(layer, table, "failed", start_time, error=message)
            raise LoadError(
                f"Load {self.load_id} stopped at {layer}.{table}: {message}"
            ) from error
        self._note(layer, table, "loaded", start_time, counts)
        return counts

    def _note(
        self,
        layer: str,
        table: str,
        status: str,
        start_time: float | None = None,
        counts: LoadCounts = LoadCounts(),
        error: str | None = None,
    ) -> None:
        elapsed_seconds = (
            0.0 if start_time is None else round(time.perf_counter() - start_time, 3)
        )
        _logger.info("%s.%s %s after %.1f s", layer, table, status, elapsed_seconds)
        self._unsaved.append(
            {
                "load_id": self.load_id,
                "attempt": self.attempt,
                "as_of": self.as_of.isoformat(" "),
                "layer": layer,
                "table_name": table,
                "status": status,
                "seconds": elapsed_seconds,
                "error": error,
                **counts._asdict(),
            }
        )

    def _save(self) -> None:
        if self._unsaved:
            append_log(self.warehouse, self._unsaved)
            self._unsaved = []
