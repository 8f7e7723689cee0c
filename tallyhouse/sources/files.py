"""File and Parquet I/O helpers for any file system that Spark supports.

Folders are written once and never overwritten. A folder is committed once Spark writes its
``_SUCCESS`` marker, so partial output from a failed write is never read.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, count_if, inline, lit, struct

from tallyhouse.sources.schemas import Schema, to_ddl

COMPRESSION = "zstd"

_SUCCESS_MARKER = "_SUCCESS"
_GLOB_CHARACTERS = re.compile(r"([\\*?\[\]{}])")


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def literally(path: str) -> str:
    """Escape glob characters in a path so that readers do not treat them as wildcards."""
    return _GLOB_CHARACTERS.sub(r"\\\1", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted glob matches under ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(
        spark, f"{literally(folder)}/{pattern}"
    )
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def list_committed_folders(
    spark: SparkSession, parent: str, depth: int = 1
) -> list[str]:
    """Return the sorted relative paths of committed folders ``depth`` levels below ``parent``."""
    markers = find(spark, parent, "*/" * depth + _SUCCESS_MARKER)
    return ["/".join(path.split("/")[-1 - depth : -1]) for path in markers]


def next_sequence_number(spark: SparkSession, parent: str, depth: int = 1) -> str:
    """Return the next zero-padded sequence number for folders ``depth`` levels below ``parent``."""
    paths = find(spark, parent, "*/" * (depth - 1) + "[0-9]*")
    used_numbers = (int(path.split("/")[-1].split(".")[0]) for path in paths)
    return f"{max(used_numbers, default=0) + 1:09d}"


def make_temporary_folder(spark: SparkSession, parent: str, name: str) -> str:
    """Create a new folder in ``parent`` that is deleted when the Spark application exits."""
    path = f"{parent.rstrip('/')}/{name}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(content)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists, without a directory listing."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def mark_committed(spark: SparkSession, folder: str) -> None:
    """Write the success marker to commit a folder populated by multiple writes."""
    write_bytes(spark, f"{folder}/{_SUCCESS_MARKER}", b"")


def read_parquet(spark: SparkSession, schema: Schema, *paths: str) -> DataFrame:
    """Read Parquet paths with an explicit schema, or return an empty DataFrame if given none."""
    if not paths:
        return create_small_dataframe(spark, schema, [])
    return spark.read.schema(to_ddl(schema)).parquet(*map(literally, paths))


def write_parquet(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> None:
    """Write rows as Parquet with a success marker, failing if the folder already exists."""
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    writer = writer.option("compression", COMPRESSION)
    writer.parquet(folder, mode="errorifexists", partitionBy=list(partition_by) or None)


def write_parquet_with_counts(
    rows: DataFrame,
    folder: str,
    conditions: Mapping[str, Column] | None = None,
    partition_by: Sequence[str] = (),
) -> dict[str, int]:
    """Write with :func:`write_parquet`, collecting row counts in the same pass.

    Returns the total under ``rows`` and the matching row count under each name in ``conditions``.
    """
    predicates = {"rows": lit(True), **(conditions or {})}
    observation = Observation()
    observed = rows.observe(
        observation, *(count_if(c).alias(name) for name, c in predicates.items())
    )
    write_parquet(observed, folder, partition_by)
    return observation.get


def create_small_dataframe(
    spark: SparkSession, schema: Schema, rows: Sequence[Sequence]
) -> DataFrame:
    """Build a DataFrame from a few rows, such as log entries, without using a Python worker."""
    structs = [struct(*map(lit, row)) for row in rows]
    struct_array = array(*(row.cast(f"struct<{to_ddl(schema)}>") for row in structs))
    return spark.range(1, numPartitions=1).select(
        inline(struct_array.cast(f"array<struct<{to_ddl(schema)}>>"))
    )
