"""Shared pytest fixtures for Spark sessions and test datasets."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tallyhouse.jobs import layers as loads
from tallyhouse.jobs.load import Load
from tallyhouse.plans.layers import open_layers
from tallyhouse.session import get_session, with_settings
from tallyhouse.sources.warehouse import TemporaryWarehouse
from tests.awkward_rows import EDGE_CASE_ROWS
from tests.support import write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    folder = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(folder / "checkpoints"),
        "spark.sql.warehouse.dir": str(folder / "catalog"),
        "spark.sql.shuffle.partitions": "8",
        # A large UTC offset and daylight saving time expose time-zone-dependent results.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.ui.explainMode": "simple",
        # Allow many stage retries: some tests lose shuffle output far more often than a cluster.
        "spark.stage.maxConsecutiveAttempts": "1000",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    session = get_session("local[8]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def large_scale(spark):
    """Return a session that simulates large tables: no auto-broadcast or partition coalescing."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return with_settings(spark, settings)


@pytest.fixture(scope="session")
def test_data() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def medium_folder(test_data) -> str:
    """Return the path to a dataset large enough to evaluate estimates and models."""
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(test_data, tmp_path_factory) -> str:
    """Extend the smallest dataset with nulls, ties, duplicates and extreme values."""
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), EDGE_CASE_ROWS, test_data / "sf0.001"
    )


@pytest.fixture(scope="session")
def awkward_warehouse(spark, awkward_folder) -> TemporaryWarehouse:
    """Return a warehouse with silver and gold layers loaded from the edge-case dataset."""
    source = open_layers(spark, awkward_folder)
    warehouse = TemporaryWarehouse(spark)
    load = Load(warehouse, source.as_of)
    loads.load_silver(load, source.bronze)
    loads.publish_gold(load)
    return warehouse
