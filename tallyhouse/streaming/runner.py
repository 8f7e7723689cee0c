"""Read a landing folder as a stream and write each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.sources.batches import BatchedTable
from tallyhouse.sources.schemas import BRONZE, to_ddl


def read_landing_stream(
    spark: SparkSession, landing_path: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream a bronze table's raw rows from the Parquet files arriving in ``landing_path``."""
    # By default, Spark would skip a file that arrives with a timestamp more than a week old.
    reader = spark.readStream.schema(to_ddl(BRONZE[table])).option(
        "maxFileAge", "36500d"
    )
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(landing_path)


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_path: str,
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a ``foreachBatch`` query, using the ``availableNow`` trigger if no interval is set."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint_path)
        .trigger(**trigger)
        .start()
    )


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the target table that it updates.

    ``to_rows`` transforms each micro-batch into changes to the table or, with ``replace_all``, its
    full contents. The table is compacted every ``compact_after`` batches to keep reads cheap.
    The checkpoint is stored in the table's folder, so a job restarted on the same folder resumes
    where it stopped.
    """

    stream: DataFrame
    table: BatchedTable
    output_mode: str = "append"
    to_rows: Callable[[DataFrame], DataFrame] = lambda batch: batch
    replace_all: bool = False
    compact_after: int = 64

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start the job on an interval such as ``1 minute``, or on available data only if unset."""
        checkpoint_path = f"{self.table.root}/_progress"
        return start_foreach_batch(
            self.stream,
            self._store,
            checkpoint_path,
            trigger_interval,
            self.output_mode,
        )

    def catch_up(self) -> DataFrame:
        """Process all available files, stop, and return the target table."""
        self.start().awaitTermination()
        return self.table.read()

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        if not self.table.apply(
            batch_id, partial(self.to_rows, batch), self.replace_all
        ):
            # This replayed batch is already committed, but must still run so Spark saves its state.
            batch.write.format("noop").mode("append").save()
        self.table.compact(self.compact_after)
