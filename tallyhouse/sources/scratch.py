"""Scratch space for intermediate results on the cluster's shared storage."""

from __future__ import annotations

import tempfile
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return a folder that all executors can access.

    Uses the session's checkpoint directory. It may be unset only in local mode, which falls back
    to the system temporary directory.
    """
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    return f"file://{tempfile.gettempdir()}"


@cache
def _get_session_folder(spark: SparkSession, parent: str) -> str:
    return files.make_temporary_folder(spark, parent, f"tallyhouse-{uuid4().hex}")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared storage that is cleaned up when the application exits."""
    return (
        f"{_get_session_folder(spark, get_shared_folder(spark))}/{prefix}-{uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once by writing it to scratch storage and reading it back.

    This truncates the lineage and survives executor loss. Downstream steps benefit from column
    pruning, and Spark plans their joins using the table's actual size.
    """
    spark = df.sparkSession
    folder = new_scratch_path(spark, "rows")
    files.write_parquet(df, folder)
    return spark.read.schema(df.schema).parquet(files.literally(folder))
