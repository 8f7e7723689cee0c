"""A stored table that is updated in incremental batches and shuffles only the changed rows."""

from __future__ import annotations

from collections.abc import Callable
from copy import copy
from functools import lru_cache, partial
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.operators.joins import semi_join
from tallyhouse.operators.shaping import conform_schema
from tallyhouse.operators.versions import last_batch_per_key
from tallyhouse.sources import files
from tallyhouse.sources.buckets import read_bucketed, write_bucketed
from tallyhouse.sources.schemas import Schema

# Sentinel batch ID for the initial load; sorts before all other batches.
FIRST_LOAD = float("-inf")

_FULL = "full"
_CHANGES = "changes"
_BATCH_COLUMN = "_batch"
_TOMBSTONE_COLUMN = "_removed"


class _BatchFolder(NamedTuple):
    """A snapshot or change folder. A higher ``level`` compacts the lower ones just before it."""

    path: str
    kind: str
    batch: float = FIRST_LOAD
    level: int = 0


def build_replacement_batch(keys_df: DataFrame, df: DataFrame) -> DataFrame:
    """Add tombstones for ``keys_df`` to ``df``, so that keys with no new rows are deleted."""
    return df.unionByName(
        keys_df.withColumn(_TOMBSTONE_COLUMN, lit(True)), allowMissingColumns=True
    )


class BatchedTable:
    """A table stored as a full snapshot plus one change folder per subsequent batch.

    With a ``key``, a batch's rows replace all earlier rows with the same key (upsert), and the
    snapshot is bucketed by it. Without one, or where it is null, rows are appended. Folders are
    named ``<sequence>/<full|changes>[.<batch>[.<level>]]`` and are visible only once committed.
    The write that applies a batch is therefore also its commit record, making each batch atomic.
    Only one job may write to a table at a time.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: Schema, key: str | None = None
    ):
        self.spark = spark
        self.root = root
        self.schema = schema
        self.key = key
        self._until = float("inf")
        self._known: tuple[int, list[_BatchFolder]] | None = None
        self._bucketed = lru_cache(maxsize=1)(partial(read_bucketed, spark, schema))

    def after(self, batch_id: float) -> BatchedTable:
        """Return a view for reading the table as of a batch or :data:`FIRST_LOAD`."""
        view = copy(self)
        view._until = batch_id
        return view

    def is_started(self) -> bool:
        """Return whether the table has any committed writes."""
        return bool(self._folders())

    def start(self, build_initial_load: Callable[[], DataFrame]) -> None:
        """Write the initial load unless the table is already initialized."""
        if not self.is_started():
            self._write(build_initial_load(), _FULL)

    def applied_batches(self) -> list[int]:
        """Return the sorted IDs of the batches recorded in storage as applied."""
        return sorted({folder.batch for folder in self._folders()} - {FIRST_LOAD})

    def apply(
        self,
        batch_id: int,
        build_batch: Callable[[], DataFrame],
        replace_all: bool = False,
    ) -> bool:
        """Write a batch unless it has already been applied, and return whether it was written.

        With ``replace_all``, the batch overwrites the table's entire contents.
        """
        applied_ids = self.applied_batches()
        if not applied_ids or batch_id > applied_ids[-1]:
            self._write(build_batch(), _FULL if replace_all else _CHANGES, batch_id)
            return True
        # Superseded folders may be deleted, so assume a compacted folder covers earlier batches.
        next_folder = next(
            folder for folder in self._folders() if folder.batch >= batch_id
        )
        if (
            next_folder.batch > batch_id
            and next_folder.kind != _FULL
            and not next_folder.level
        ):
            raise ValueError(
                f"Batch {batch_id} comes too late: {self.root} is at {applied_ids[-1]}."
            )
        return False

    def read(self, *columns: str, only: DataFrame | None = None) -> DataFrame:
        """Read ``columns`` (default: all) of the current rows, filtered to ``only``'s keys if set."""
        columns = columns or tuple(self.schema)
        live_folders = self._live()
        if not self.key or not live_folders:
            return self.stored().select(*columns)
        change_schema = {
            **self.schema,
            _BATCH_COLUMN: "bigint",
            _TOMBSTONE_COLUMN: "boolean",
        }
        change_paths = [
            folder.path for folder in live_folders if folder.kind == _CHANGES
        ]
        changes_df = files.read_parquet(self.spark, change_schema, *change_paths)
        latest_df = (
            last_batch_per_key(changes_df, self.key, _BATCH_COLUMN)
            if len(change_paths) > 1
            else changes_df
        )
        if change_paths and only is not None:
            latest_df = semi_join(latest_df, only, self.key)
        latest_df = latest_df.where(col(_TOMBSTONE_COLUMN).isNull()).select(*columns)
        if live_folders[0].kind != _FULL:
            return latest_df
        snapshot = self._bucketed(live_folders[0].path)
        snapshot = snapshot if only is None else snapshot.matching(only)
        if not change_paths:
            return snapshot.rows().select(*columns)
        return (
            snapshot.matching(changes_df, "anti")
            .rows()
            .select(*columns)
            .union(latest_df)
        )

    def brought_by(self, batch_id: int) -> DataFrame:
        """Return the rows added by a batch."""
        batch_paths = (
            f.path
            for f in self._folders()
            if (f.kind, f.batch, f.level) == (_CHANGES, batch_id, 0)
        )
        df = files.read_parquet(
            self.spark, {**self.schema, _TOMBSTONE_COLUMN: "boolean"}, *batch_paths
        )
        return df.where(col(_TOMBSTONE_COLUMN).isNull()).drop(_TOMBSTONE_COLUMN)

    def stored(self) -> DataFrame:
        """Read all rows in the live folders, including superseded rows. Requires no join."""
        live_folders = self._live()
        if not self.key or not live_folders or live_folders[0].kind != _FULL:
            return files.read_parquet(
                self.spark, self.schema, *(folder.path for folder in live_folders)
            )
        changes_df = files.read_parquet(
            self.spark, self.schema, *(folder.path for folder in live_folders[1:])
        )
        return self._bucketed(live_folders[0].path).rows().union(changes_df)

    def compact(self, min_batches: int = 1) -> None:
        """Compact the change folders once at least ``min_batches`` have accumulated.

        A keyed table gets a new snapshot. An append-only table merges folders of the same level,
        which keeps write amplification low as the table grows.
        """
        change_folders = [folder for folder in self._live() if folder.kind == _CHANGES]
        if self.key:
            if len(change_folders) >= min_batches:
                self._write(self.read(), _FULL, change_folders[-1].batch)
            return
        same_level = list(
            takewhile(
                lambda folder: folder.level == change_folders[-1].level,
                change_folders[::-1],
            )
        )
        if len(same_level) >= max(min_batches, 2):
            df = files.read_parquet(
                self.spark, self.schema, *(folder.path for folder in same_level)
            )
            self._write(
                df, _CHANGES, change_folders[-1].batch, change_folders[-1].level + 1
            )
            self.compact(min_batches)

    def superseded(self) -> list[str]:
        """Return the paths of obsolete folders. The caller is responsible for deleting them."""
        live_folders = self._live()
        return [
            folder.path.rpartition("/")[0]
            for folder in self._folders()
            if folder not in live_folders
        ]

    def _listing(self) -> tuple[int, list[_BatchFolder]]:
        """Return the next unused sequence number and the committed folders.

        The cached listing is refreshed only if another writer used that number or was mid-write.
        """
        listing = self._known
        if listing is None or files.exists(self.spark, f"{self.root}/{listing[0]:09d}"):
            next_seq = int(files.next_sequence_number(self.spark, self.root))
            folders = []
            committed_seq = 0
            for name in files.list_committed_folders(self.spark, self.root, depth=2):
                committed_seq, kind, *batch_and_level = name.replace("/", ".").split(
                    "."
                )
                folders.append(
                    _BatchFolder(
                        f"{self.root}/{name}", kind, *map(int, batch_and_level)
                    )
                )
            listing = next_seq, folders
            self._known = listing if int(committed_seq) + 1 == next_seq else None
        return listing

    def _folders(self) -> list[_BatchFolder]:
        return [folder for folder in self._listing()[1] if folder.batch <= self._until]

    def _live(self) -> list[_BatchFolder]:
        live_folders: list[_BatchFolder] = []
        for folder in self._folders():
            if folder.kind == _FULL:
                live_folders.clear()
            while (
                live_folders
                and live_folders[-1].kind == _CHANGES
                and live_folders[-1].level < folder.level
            ):
                live_folders.pop()
            live_folders.append(folder)
        return live_folders

    def _write(self, df: DataFrame, kind: str, *batch_and_level: int) -> None:
        next_seq, folders = self._listing()
        name = ".".join([kind, *map(str, batch_and_level)])
        folder = _BatchFolder(
            f"{self.root}/{next_seq:09d}/{name}", kind, *batch_and_level
        )
        if kind == _CHANGES:
            tombstone_field = (
                {_TOMBSTONE_COLUMN: "boolean"}
                if _TOMBSTONE_COLUMN in df.columns
                else {}
            )
            conformed_df = conform_schema(df, {**self.schema, **tombstone_field})
            batch_df = conformed_df.withColumn(
                _BATCH_COLUMN, lit(folder.batch).cast("bigint")
            )
            files.write_parquet(batch_df, folder.path)
        elif self.key:
            write_bucketed(conform_schema(df, self.schema), folder.path, self.key)
        else:
            files.write_parquet(conform_schema(df, self.schema), folder.path)
        self._known = next_seq + 1, [*folders, folder]
