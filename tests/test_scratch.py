"""Test that intermediate results are materialized to storage shared by all executors."""

from types import SimpleNamespace

import pytest

from tallyhouse.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    get_shared_folder,
)
from tests.support import assert_rows


def make_fake_session(master, settings):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_rows_are_materialized_in_the_checkpoint_folder(spark):
    materialized_df = materialize(spark.range(2))
    assert_rows(materialized_df, [(0,), (1,)])
    assert materialized_df.inputFiles()
    assert all(
        spark.conf.get(CHECKPOINT_SETTING) in path
        for path in materialized_df.inputFiles()
    )


def test_cluster_requires_configured_checkpoint_folder():
    assert (
        get_shared_folder(make_fake_session("yarn", {CHECKPOINT_SETTING: "/shared"}))
        == "/shared"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(make_fake_session("yarn", {}))


def test_local_mode_falls_back_to_temp_folder():
    assert get_shared_folder(make_fake_session("local[2]", {})).startswith("file:")
