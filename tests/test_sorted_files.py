"""Test that order lines are split into date-sorted files regardless of input partition size."""

from collections import Counter

import pytest
from pyspark.sql.functions import input_file_name

from tallyhouse.jobs import layers, queries
from tallyhouse.jobs.load import Load
from tallyhouse.plans.layers import open_layers
from tallyhouse.session import with_settings
from tallyhouse.sources.schemas import BRONZE
from tallyhouse.sources.warehouse import TemporaryWarehouse
from tests.support import assert_rows, collect_rows, table

SALES_LINES = [
    {"sls_order_dt": 20240101 + n % 12 * 100 + n % 23, "sls_cust_id": n}
    for n in range(2000)
]


@pytest.fixture(scope="module")
def small_tasks(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
    }
    return with_settings(spark, settings)


@pytest.fixture(scope="module")
def one_file(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("lines")
    for name, schema in BRONZE.items():
        df = table(spark, schema, SALES_LINES if name == "crm_sales_details" else [])
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def assert_split_into_sorted_files(stored_df):
    dates_by_file = {}
    for path, order_date in collect_rows(
        stored_df.select(input_file_name(), "sls_order_dt")
    ):
        dates_by_file.setdefault(path, []).append(order_date)
    assert sum(map(len, dates_by_file.values())) == len(SALES_LINES)
    assert all(
        dates == sorted(dates) and len(dates) < len(SALES_LINES) / 3
        for dates in dates_by_file.values()
    )


def get_max_rows_per_file(stored_df):
    return max(Counter(collect_rows(stored_df.select(input_file_name()))).values())


def assert_skewed_date_is_split(spark, folder, skewed_date):
    lines = [
        {**line, "sls_order_dt": skewed_date} for line in SALES_LINES
    ] * 2 + SALES_LINES[:200]
    raw_df = table(spark, BRONZE["crm_sales_details"], lines)
    raw_df.coalesce(1).write.parquet(f"{folder}/crm_sales_details.parquet")
    stored_df = queries.silver_sales(spark, folder)
    assert_rows(stored_df, open_layers(spark, folder).silver("crm_sales_details"))
    assert get_max_rows_per_file(stored_df) < len(lines) / 3


def test_silver_load_splits_single_input_into_sorted_files(small_tasks, one_file):
    warehouse = TemporaryWarehouse(small_tasks)
    layers.load_silver(Load(warehouse), open_layers(small_tasks, one_file).bronze)
    assert_split_into_sorted_files(warehouse.table("silver", "crm_sales_details"))


def test_standalone_sales_load_writes_multiple_sorted_files(small_tasks, one_file):
    assert_split_into_sorted_files(queries.silver_sales(small_tasks, one_file))


@pytest.mark.parametrize("day", [20241129, 0])
def test_skewed_or_missing_date_is_split_across_tasks(small_tasks, tmp_path, day):
    assert_skewed_date_is_split(small_tasks, str(tmp_path), day)


def test_file_splitting_works_without_adaptive_execution(small_tasks, one_file):
    session = with_settings(small_tasks, {"spark.sql.adaptive.enabled": "false"})
    assert_split_into_sorted_files(queries.silver_sales(session, one_file))


def test_more_rows_increase_file_count_not_file_size(
    small_tasks, one_file, monkeypatch
):
    monkeypatch.setattr("tallyhouse.sources.warehouse._LINES_PER_FILE", 50)
    stored_df = queries.silver_sales(small_tasks, one_file)
    assert_split_into_sorted_files(stored_df)
    assert get_max_rows_per_file(stored_df) <= 75


def test_skewed_date_is_split_when_table_is_too_large_to_range_partition(
    small_tasks, tmp_path, monkeypatch
):
    monkeypatch.setattr("tallyhouse.sources.warehouse._LINES_PER_FILE", 1)
    assert_skewed_date_is_split(small_tasks, str(tmp_path), 20241129)
