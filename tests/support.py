"""Helpers for building test tables and comparing results with expected rows or reference SQL."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from threading import Event

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.layers import DerivedLayers
from tallyhouse.plans.star import StarSchema, StoredDimension
from tallyhouse.sources.inputs import DEFAULT_AS_OF
from tallyhouse.sources.schemas import GOLD, INPUTS, Schema, to_ddl

# Each row is either a tuple of all column values or a dict of the non-null values.
Rows = Iterable[Sequence | Mapping]

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(schema: Schema, rows: Rows) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema, row, strict=True))
        for row in rows
    ]
    assert all(record.keys() <= schema.keys() for record in records)
    fields = [(name, ARROW_TYPES[data_type]) for name, data_type in schema.items()]
    return pa.Table.from_pylist(records, pa.schema(fields))


def table(spark: SparkSession, schema: Schema | str, rows: Rows) -> DataFrame:
    if isinstance(schema, str):
        schema = dict(column.split() for column in schema.split(","))
    return spark.createDataFrame(make_arrow_table(schema, rows), to_ddl(schema))


def make_layers(spark: SparkSession, **bronze: Rows) -> DerivedLayers:
    """Build the derived layers from bronze rows. Omitted tables are empty."""
    return DerivedLayers(
        lambda name: table(spark, INPUTS[name], bronze.get(name, [])), DEFAULT_AS_OF
    )


def make_star(
    spark: SparkSession, fact: Rows, customers: Rows = (), products: Rows = ()
) -> StarSchema:
    return StarSchema(
        table(spark, GOLD["fact_sales"], fact),
        StoredDimension(table(spark, GOLD["dim_customers"], customers), "customer_key"),
        StoredDimension(table(spark, GOLD["dim_products"], products), "product_key"),
    )


def write_data_folder(folder: Path, rows: Mapping[str, Rows], base: Path) -> str:
    """Copy the input tables from ``base`` to ``folder``, appending the given rows."""
    for name, schema in INPUTS.items():
        extra_table = make_arrow_table(schema, rows.get(name, []))
        base_table = pq.read_table(base / f"{name}.parquet").cast(extra_table.schema)
        pq.write_table(
            pa.concat_tables([base_table, extra_table]), folder / f"{name}.parquet"
        )
    return str(folder)


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows in order as tuples, rounding floats to ten significant digits."""
    arrow_table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        tuple(
            float(f"{value:.10g}") if isinstance(value, float) else value
            for value in row
        )
        for row in zip(*(column.to_pylist() for column in arrow_table.columns))
    ]


def assert_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable
) -> None:
    """Assert that both inputs contain the same rows, counting duplicates and ignoring order."""
    actual_counts = Counter(collect_rows(actual))
    expected_counts = Counter(
        collect_rows(expected)
        if isinstance(expected, DataFrame | pa.Table)
        else expected
    )
    extra = list((actual_counts - expected_counts).items())
    missing = list((expected_counts - actual_counts).items())
    assert not extra and not missing, f"unexpected: {extra[:5]}, missing: {missing[:5]}"


def run_sql(folder: str, query: str) -> pa.Table:
    """Run a SQL query in DuckDB against the input tables in ``folder``."""
    with duckdb.connect() as connection:
        for name in INPUTS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(result: pa.Table, folder: str, query: str) -> None:
    """Assert that ``result`` has the same column names, types and rows as the query output."""
    expected = run_sql(folder, query)
    assert result.schema.names == expected.schema.names
    assert result.schema.types == expected.schema.types
    assert_rows(result, expected)


def precompute_in_parallel(
    request, compute: Callable[[str], object]
) -> dict[str, Future]:
    """Run ``compute`` concurrently for the ``name`` of each selected test that uses the fixture.

    Small Spark jobs mostly wait, so this is several times faster than running them sequentially.
    """
    module_items = (
        item for item in request.session.items if item.module is request.module
    )
    dependent_items = (
        item for item in module_items if request.fixturename in item.fixturenames
    )
    names = dict.fromkeys(item.callspec.params["name"] for item in dependent_items)
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(compute, name) for name in names}


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss by repeatedly unregistering all shuffle output.

    The interval backs off exponentially so that jobs eventually finish even on slow machines.
    """
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    stop_event = Event()

    def drop_shuffle_output_periodically() -> None:
        interval_seconds = 1.0
        while not stop_event.wait(interval_seconds):
            tracker.removeOutputsOnExecutor(spark.conf.get("spark.executor.id"))
            interval_seconds *= 1.1

    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(drop_shuffle_output_periodically)
        try:
            yield
        finally:
            stop_event.set()
        future.result()


def physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def get_operators_above_scan(rows: DataFrame, marker: str) -> list[str]:
    """Return the operator names from each file scan containing ``marker`` up to the plan root."""
    operators, path = [], []
    for line in physical_plan(rows).splitlines():
        indent, name = re.match(r"([^A-Za-z]*)(\w*)", line).groups()
        path = [node for node in path if node[0] < len(indent)] + [(len(indent), name)]
        if name == "FileScan" and marker in line:
            operators += [name for _, name in reversed(path)]
    assert operators, f"No scan shows {marker}"
    return operators
