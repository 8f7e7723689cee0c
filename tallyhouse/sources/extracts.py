"""Read the source systems' CSV extracts: a header row, then unquoted comma-separated fields.

Lines are read as text and parsed with column expressions. Spark's CSV reader is more permissive
than the declared types, silently drops whitespace-only lines, and gives no rejection reason.
"""

from __future__ import annotations

import posixpath
from collections.abc import Mapping
from fnmatch import fnmatchcase
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    assert_true,
    broadcast,
    col,
    explode,
    format_string,
    get,
    left,
    length,
    lit,
    size,
    split,
    when,
    xxhash64,
)

from tallyhouse.operators.ordering import offset_in_partition
from tallyhouse.operators.shaping import union_all
from tallyhouse.session import estimate_size_bytes, with_settings
from tallyhouse.sources import files
from tallyhouse.sources.schemas import BRONZE, MAX_TEXT_LENGTH, REJECTED_LINE, Schema

# Glob pattern for each bronze table's files, relative to the source folder.
EXTRACT_FILES: Mapping[str, str] = {
    "crm_cust_info": "source_crm/cust_info*.csv",
    "crm_prd_info": "source_crm/prd_info*.csv",
    "crm_sales_details": "source_crm/sales_details*.csv",
    "erp_cust_az12": "source_erp/cust_az12*.csv",
    "erp_loc_a101": "source_erp/loc_a101*.csv",
    "erp_px_cat_g1v2": "source_erp/px_cat_g1v2*.csv",
}

# Accepted text format for each type. The cast then validates numeric ranges and calendar dates.
_INTEGER_PATTERN = "-?[0-9]+"
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TYPE_PATTERNS = {
    "string": "[^,]+",
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + "(?: (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?",
}

# Bounds on the input block size, which is chosen to spread the read across all cores.
_MIN_BLOCK_BYTES = 4 << 20
_MAX_BLOCK_BYTES = 128 << 20


def find_extracts(spark: SparkSession, source: str, pattern: str) -> list[str]:
    """Return the files under ``source`` that match a glob pattern, ignoring file name case.

    Raises ``FileNotFoundError`` if none match, so that a late extract cannot empty its table.
    """
    folder, name = posixpath.split(pattern)
    candidates = files.find(spark, source, posixpath.join(folder, "*"))
    matches = [
        p
        for p in candidates
        if fnmatchcase(posixpath.basename(p).lower(), name.lower())
    ]
    if not matches:
        raise FileNotFoundError(f"No file in {source} matches {pattern}")
    return matches


def read_lines(
    spark: SparkSession, *paths: str, block_bytes: int | None = None
) -> DataFrame:
    """Read text lines and their positions from files or folders, skipping each file's header.

    A separate session reads one file block per partition, so a line's offset in its partition
    equals its offset in the block. If files span several blocks, a first pass counts the lines per
    block so that ``line_no`` is relative to the file. The lines themselves are never shuffled.
    """
    escaped_paths = [files.literally(path) for path in paths]
    size_bytes = estimate_size_bytes(spark.read.text(escaped_paths))
    if block_bytes is None:
        cores = spark.sparkContext.defaultParallelism
        block_bytes = min(max(size_bytes // cores, _MIN_BLOCK_BYTES), _MAX_BLOCK_BYTES)
    read_session = with_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": block_bytes,
            "spark.sql.files.openCostInBytes": block_bytes,
            "spark.sql.files.maxPartitionNum": 2**31 - 1,
        },
    )
    lines = read_session.read.text(escaped_paths, lineSep="\n").select(
        col("_metadata.file_path").alias("file_path"),
        col("_metadata.file_block_start").alias("block_start"),
        (offset_in_partition() + 1).alias("line_no"),
        col("value").alias("line_text"),
    )
    return (_number_lines_per_file(lines) if size_bytes > block_bytes else lines).where(
        col("line_no") > 1
    )


def _number_lines_per_file(lines: DataFrame) -> DataFrame:
    """Convert block-relative line numbers to file-relative line numbers."""
    running_count = F.sum("count").over(
        Window.partitionBy("file_path").orderBy("block_start")
    )
    block_id = xxhash64("file_path", "block_start").alias("block")
    offsets = (
        lines.groupBy("file_path", "block_start")
        .count()
        .select(block_id, (running_count - col("count")).alias("offset"))
    )
    # Safe to broadcast: two numbers per block is less than the block list Spark already holds.
    joined = lines.select("*", block_id).join(broadcast(offsets), "block")
    return joined.withColumn("line_no", col("line_no") + col("offset")).select(
        *lines.columns
    )


def parse_lines(
    lines: DataFrame, schema: Schema, max_length: int = MAX_TEXT_LENGTH
) -> DataFrame:
    """Parse non-empty ``line_text`` values into the schema's columns, by position.

    Empty fields become null and strings are unchanged. Adds a ``reason`` column: null for a valid
    line, otherwise the first failed check of ``field_count``, ``bad_value`` and ``too_long``.
    """
    text = col("line_text")
    body = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)
    fields = col("_fields")
    values = {}
    cast_failures = []
    length_violations = []
    for position, (name, data_type) in enumerate(schema.items()):
        field = get(fields, position)
        values[name] = when(field != "", field.try_cast(data_type))
        if data_type == "string":
            length_violations.append(length(field) > max_length)
        else:
            cast_failures.append((field != "") & values[name].isNull())
    line_pattern = ",".join(
        f"(?:{_TYPE_PATTERNS[data_type]})?" for data_type in schema.values()
    )
    reason = (
        when(size(fields) != len(schema), "field_count")
        .when(
            reduce(or_, cast_failures, ~col("_body").rlike(rf"\A{line_pattern}\z")),
            "bad_value",
        )
        .when(reduce(or_, length_violations, lit(False)), "too_long")
    )
    # Exploding a one-element array keeps a later filter from repeating the split for every field.
    return (
        lines.where(~text.isin("", "\r"))
        .withColumn("_body", body)
        .withColumn("_fields", explode(array(split("_body", ","))))
        .withColumns({**values, "reason": reason})
        .drop("_body", "_fields")
    )


def read_extract(spark: SparkSession, schema: Schema, *paths: str) -> DataFrame:
    """Read and parse CSV files. Only rejected lines keep their raw text, path and line number."""
    parsed = parse_lines(read_lines(spark, *paths), schema)
    is_rejected = col("reason").isNotNull()
    return parsed.withColumns(
        {name: when(is_rejected, col(name)) for name in REJECTED_LINE}
    )


def fail_on_rejected(parsed: DataFrame) -> DataFrame:
    """Return the parsed lines with a lazy assertion that fails the job on any rejected line."""
    message = format_string("%s in line %d of %s", "reason", "line_no", "file_path")
    return parsed.where(assert_true(col("reason").isNull(), message).isNull())


def find_rejected_lines(
    raw_lines: DataFrame, schemas: Mapping[str, Schema] = BRONZE
) -> DataFrame:
    """Return the raw lines that fail schema validation, with the rejection ``reason``.

    ``raw_lines`` must have ``feed`` (the target table), ``line_no`` and ``line_text`` columns.
    Headers and feeds not in ``schemas`` are skipped. Each feed gets its own filtered scan, because
    combining the checks for all feeds generates more code than the JVM will compile.
    """
    data_lines = raw_lines.where(col("line_no") != 1)
    return union_all(
        parse_lines(data_lines.where(col("feed") == feed), schema)
        .where(col("reason").isNotNull())
        .select(*raw_lines.columns, "reason")
        for feed, schema in schemas.items()
    )
