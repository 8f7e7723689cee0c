"""Test each streaming job against its batch definition after a pre-commit crash and restart."""

import os
from dataclasses import replace
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.cli import STREAMS
from tallyhouse.definitions import standalone_sql
from tallyhouse.plans.layers import StoredLayers
from tallyhouse.sources.batches import BatchedTable
from tallyhouse.streaming.runner import read_landing_stream
from tests.support import assert_matches_sql, precompute_in_parallel

NUM_FILES = 4

# The last file gets this old modification time to simulate a file restored from a backup.
BASE_TIMESTAMP = 1_000_000_000

DEFINITIONS = {
    "fact": "fact_sales",
    "customers": "latest_customer_records",
    "daily-sales": "daily_sales",
    "segments": "segment_per_customer",
    "monitor": "order_line_violations",
}


class CrashingTable(BatchedTable):
    """Sink that fails after writing the second micro-batch, before Spark commits it."""

    def apply(self, batch_id, *args):
        result = super().apply(batch_id, *args)
        if batch_id == 1:
            raise OSError("power cut")
        return result


@pytest.fixture(scope="module")
def restarted_streams(
    request, spark, awkward_folder, awkward_warehouse, tmp_path_factory
):
    layers = StoredLayers(awkward_warehouse)
    lookups = {
        "fact": [layers.gold("dim_customers"), layers.gold("dim_products")],
        "monitor": [layers.silver("crm_cust_info")],
    }
    root = tmp_path_factory.mktemp("streams")

    def run_with_restart(name):
        source, job_factory, _ = STREAMS[name]
        rows = pq.read_table(f"{awkward_folder}/{source}.parquet")
        shuffled_indices = Random(3).sample(range(rows.num_rows), rows.num_rows)
        landing_dir = root / f"{name}-landing"
        landing_dir.mkdir()

        def write_landing_files(file_indices):
            for i in file_indices:
                pq.write_table(
                    rows.take(shuffled_indices[i::NUM_FILES]),
                    landing_dir / f"{i}.parquet",
                )

        def build_job():
            stream_df = read_landing_stream(
                spark, str(landing_dir), source, files_per_batch=1
            )
            return job_factory(stream_df, str(root / name), *lookups.get(name, []))

        write_landing_files(range(NUM_FILES - 1))
        initial_job = build_job()
        with pytest.raises(StreamingQueryException, match="power cut"):
            crashing_table = CrashingTable(
                spark,
                initial_job.table.root,
                initial_job.table.schema,
                initial_job.table.key,
            )
            replace(initial_job, table=crashing_table).catch_up()
        write_landing_files([NUM_FILES - 1])
        os.utime(
            landing_dir / f"{NUM_FILES - 1}.parquet", (BASE_TIMESTAMP, BASE_TIMESTAMP)
        )
        restarted_job = replace(build_job(), compact_after=3)
        return restarted_job.catch_up().toArrow(), restarted_job.table.applied_batches()

    return precompute_in_parallel(request, run_with_restart)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_output_is_exactly_once_after_restart(
    restarted_streams, awkward_folder, name
):
    rows, batch_ids = restarted_streams[name].result()
    assert batch_ids == list(range(NUM_FILES))
    assert_matches_sql(rows, awkward_folder, standalone_sql(DEFINITIONS[name]))
