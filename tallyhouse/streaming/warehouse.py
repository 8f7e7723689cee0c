"""Incrementally update a whole warehouse, including its reports, from incoming CRM files.

The three CRM tables are read as one stream, and each micro-batch becomes one delivery. After a
restart, Spark replays a batch with the same files and ID, so each file is applied exactly once.

A delivered order replaces the stored one, so all lines of an order must arrive in one file. Within
a micro-batch, later files supersede earlier ones, ordered by modification time and then by path.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, struct
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.incremental.live import LiveWarehouse
from tallyhouse.operators.versions import last_batch_per_key
from tallyhouse.sources import files
from tallyhouse.sources.schemas import DELIVERY_NO
from tallyhouse.sources.scratch import materialize, new_scratch_path
from tallyhouse.streaming.runner import read_landing_stream, start_foreach_batch

# Upsert key expression per table. A row supersedes rows with the same key from earlier files.
_UPSERT_KEYS = {
    "crm_cust_info": "struct(cst_id, cst_create_date)",
    "crm_prd_info": "prd_id",
    "crm_sales_details": "sls_ord_num",
}
_FILE_COLUMN = "_file"


def start_landing_ingestion(
    warehouse: LiveWarehouse, landing_path: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start ingesting Parquet files from ``<landing_path>/<table>`` into a loaded warehouse.

    Runs indefinitely with an interval such as ``10 minutes``; otherwise stops once caught up.
    """
    if not warehouse.exists():
        raise LookupError(
            "A warehouse needs its first load before it can follow a stream."
        )
    spark = warehouse.spark
    first_delivery_no = _get_first_delivery_number(warehouse)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Stage the batch: it is read many times, and by the warehouse's session, not the stream's.
        folder = new_scratch_path(spark, "delivery")
        delivery_no = first_delivery_no + batch_id
        files.write_parquet(batch, folder)
        staged = files.read_parquet(spark, dict(batch.dtypes), folder)
        delivery = {
            table: _get_latest_delivered_rows(staged, table, delivery_no)
            for table in _UPSERT_KEYS
        }
        warehouse.deliver(delivery_no, delivery)
        warehouse.publish()

    file_metadata = struct(
        "_metadata.file_modification_time", "_metadata.file_path"
    ).alias(_FILE_COLUMN)
    table_streams = (
        read_landing_stream(spark, f"{landing_path}/{table}", table).select(
            struct("*").alias(table), file_metadata
        )
        for table in _UPSERT_KEYS
    )
    stream = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), table_streams
    )
    return start_foreach_batch(
        stream,
        process_batch,
        f"{warehouse.stream_progress}/{first_delivery_no}",
        trigger_interval,
    )


def _get_latest_delivered_rows(
    batch: DataFrame, table: str, delivery_no: int
) -> DataFrame:
    """Return a table's rows from a micro-batch, keeping only the latest file's rows per key."""
    df = batch.dropna(subset=[table]).select(f"{table}.*", _FILE_COLUMN)
    keyed = df.withColumn("_key", expr(_UPSERT_KEYS[table]))
    latest = last_batch_per_key(keyed, "_key", _FILE_COLUMN).drop("_key", _FILE_COLUMN)
    return materialize(latest.withColumn(DELIVERY_NO, lit(delivery_no)))


def _get_first_delivery_number(warehouse: LiveWarehouse) -> int:
    """Return the first micro-batch's delivery number, which also names the checkpoint folder."""
    checkpoints = files.find(warehouse.spark, warehouse.stream_progress, "[0-9]*")
    return (
        int(checkpoints[0].rpartition("/")[2])
        if checkpoints
        else max(warehouse.last_delivery(), 0) + 1
    )
