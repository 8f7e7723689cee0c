"""Tests for the arguments, output and exit codes of the CLI commands."""

import shutil

import pytest

from tallyhouse.catalog import QUERIES
from tallyhouse.cli import main
from tallyhouse.incremental.live import LiveWarehouse
from tallyhouse.incremental.merges import order_lines_table
from tests.sample_extracts import write_extracts
from tests.support import assert_rows

pytestmark = pytest.mark.usefixtures("spark")


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    listed_queries = {
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if line[0] == " "
    }
    assert listed_queries == set(QUERIES)


def test_failed_refresh_prints_resume_hint(tmp_path, capsys):
    assert main(["refresh", str(tmp_path / "nothing"), str(tmp_path / "out")]) == 1
    assert "--load-id" in capsys.readouterr().err


def test_refresh_then_check_then_query(spark, tmp_path):
    warehouse, findings, output = (
        str(tmp_path / name) for name in ("out", "findings", "answer")
    )
    assert (
        main(
            ["refresh", write_extracts(tmp_path / "in"), warehouse, "--prefix", "cli_"]
        )
        == 0
    )

    assert main(["check", warehouse, "--findings", findings]) == 1
    assert_rows(
        spark.read.parquet(f"{findings}/missing_product").select("order_number"),
        [("B",)],
    )

    assert main(["query", "revenue_by_category", warehouse, "--output", output]) == 0
    assert_rows(spark.read.parquet(output), [("Camping", 200), (None, 7)])


def test_merge_applies_all_batches(spark, test_data, tmp_path):
    assert main(["merge", "sales", str(test_data / "sf0.001"), str(tmp_path)]) == 0
    assert order_lines_table(spark, str(tmp_path)).applied_batches() == [1, 2, 3, 4]


def test_stream_processes_available_files(awkward_folder, tmp_path):
    landing = tmp_path / "landing"
    target = tmp_path / "counts"
    landing.mkdir()
    shutil.copy(f"{awkward_folder}/crm_sales_details.parquet", landing)
    command = ["stream", "monitor", str(landing), str(target)]
    assert main(command) == 2
    assert main([*command, "--lookups", awkward_folder]) == 0
    assert list(target.glob("*/full.0/_SUCCESS"))


def test_follow_passes_inputs_to_live_warehouse(test_data, tmp_path, monkeypatch):
    calls = []
    monkeypatch.setattr(LiveWarehouse, "catch_up", lambda _, *args: calls.append(args))
    assert (
        main(
            [
                "follow",
                str(test_data / "sf0.001"),
                str(tmp_path),
                "--as-of",
                "2026-02-01",
            ]
        )
        == 0
    )
    ((read_initial_load, deltas, as_of),) = calls
    assert as_of.year == 2026
    for name, delta_df in deltas.items():
        assert delta_df.columns == [*read_initial_load(name).columns, "delivery_no"]
