"""Run vectorized functions on the executors over size-bounded blocks of texts."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

import tallyhouse
from tallyhouse.llm.blocks import slices_by_size
from tallyhouse.llm.columns import sanitize_text
from tallyhouse.sources import files
from tallyhouse.sources.scratch import new_scratch_path

# Intermediate arrays use tens of bytes of memory per byte of text.
BLOCK_BYTES = 2 << 20


@cache
def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors, so they only need its dependencies installed."""
    package_dir = Path(tallyhouse.__file__).parent
    buffer = io.BytesIO()
    if not package_dir.is_dir():
        # The package was imported from an archive, which spark-submit has already distributed.
        return
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{new_scratch_path(spark, package_dir.name)}.zip"
    files.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(files.qualify_path(spark, path))


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], Sequence],
    schema_ddl: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF, returning a ``schema_ddl`` struct.

    ``func`` receives a block of complete, non-null texts and returns one array per field. Only the
    texts are transferred from the JVM to Python.
    """
    ship_library(spark)
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    @arrow_udf(schema)
    def process_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = batch.cast(pa.string())
            for block_slice in slices_by_size(texts, block_bytes):
                results = zip(func(texts[block_slice]), arrow_fields, strict=True)
                arrays = [
                    pa.array(values).cast(field.type) for values, field in results
                ]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    return process_blocks(sanitize_text())
