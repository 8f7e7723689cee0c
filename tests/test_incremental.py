"""Tests for batched tables and incremental merges."""

import shutil
from datetime import date, datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from tallyhouse.incremental import merges
from tallyhouse.incremental.restatements import MonthlySales
from tallyhouse.sources import files
from tallyhouse.sources.batches import BatchedTable, build_replacement_batch
from tallyhouse.sources.buckets import read_bucketed, write_bucketed
from tallyhouse.sources.inputs import DELIVERY_TABLES
from tallyhouse.sources.schemas import INPUTS
from tests.support import assert_rows, get_operators_above_scan, table

KEY_VALUE_SCHEMA = {"k": "int", "v": "string"}


def make_feed(spark, source, initial_rows, delta_rows):
    delta_name = DELIVERY_TABLES[source]
    return table(spark, INPUTS[source], initial_rows), table(
        spark, INPUTS[delta_name], delta_rows
    )


class TestBatchedTable:
    CURRENT = [(1, "new"), (2, "old"), (None, "old"), (None, "new")]

    @pytest.fixture
    def stored(self, spark, tmp_path):
        stored = BatchedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, key="k")
        stored.start(
            lambda: table(
                spark,
                KEY_VALUE_SCHEMA,
                [(1, "old"), (1, "old"), (2, "old"), (None, "old")],
            )
        )
        stored.apply(
            5, lambda: table(spark, KEY_VALUE_SCHEMA, [(1, "new"), (None, "new")])
        )
        return stored

    def test_apply_is_idempotent_and_rejects_out_of_order_batches(self, spark, stored):
        reopened = BatchedTable(spark, stored.root, KEY_VALUE_SCHEMA, key="k")
        reopened.start(pytest.fail)
        assert not reopened.apply(5, pytest.fail)
        with pytest.raises(ValueError, match="too late"):
            reopened.apply(4, pytest.fail)
        assert_rows(reopened.read(), self.CURRENT)

    def test_failed_batch_is_not_committed_and_can_be_retried(self, spark, stored):
        df = spark.range(2, 4, numPartitions=2).select(col("id").alias("k"))
        failing_col = when(col("k") == 3, raise_error(lit("lost a task"))).otherwise(
            "newer"
        )
        with pytest.raises(Exception, match="lost a task"):
            stored.apply(6, lambda: df.withColumn("v", failing_col))
        assert stored.applied_batches() == [5]
        assert_rows(stored.read(), self.CURRENT)
        assert stored.apply(6, lambda: df.withColumn("v", lit("newer")))
        assert_rows(stored.read().where("k > 1"), [(2, "newer"), (3, "newer")])

    def test_read_filters_by_key(self, spark, stored):
        keys_df = table(spark, "k int", [(1,), (1,), (9,), (None,)])
        assert_rows(stored.read("v", only=keys_df), [("new",)])

    def test_compaction_preserves_rows_and_batch_history(self, spark, stored):
        stored.compact()
        assert all("/full.5/" in path for path in stored.read().inputFiles())
        stored.apply(6, lambda: table(spark, KEY_VALUE_SCHEMA, [(1, "newer")]))
        assert stored.applied_batches() == [5, 6]
        assert_rows(stored.read(), [(1, "newer"), *self.CURRENT[1:]])

    def test_superseded_directories_are_safe_to_delete(
        self, spark, stored, tmp_path_factory
    ):
        assert stored.superseded() == []
        stored.compact()
        ignore = shutil.ignore_patterns(
            *(Path(path).name for path in stored.superseded())
        )
        copy_dir = shutil.copytree(
            stored.root, tmp_path_factory.mktemp("copy") / "t", ignore=ignore
        )
        vacuumed = BatchedTable(spark, str(copy_dir), KEY_VALUE_SCHEMA, key="k")
        assert len(list(copy_dir.iterdir())) == 1
        assert not vacuumed.apply(4, pytest.fail) and not vacuumed.apply(5, pytest.fail)
        assert_rows(vacuumed.read(), self.CURRENT)

    def test_supports_deletes_and_time_travel(self, spark, stored):
        keys_df = table(spark, "k int", [(1,), (2,)])
        updates_df = table(spark, KEY_VALUE_SCHEMA, [(2, "newer")])
        stored.apply(6, lambda: build_replacement_batch(keys_df, updates_df))
        assert_rows(stored.read(), [(2, "newer"), *self.CURRENT[2:]])
        assert_rows(stored.after(5).read(), self.CURRENT)

    def test_stored_rows_are_never_shuffled_even_with_a_hot_key(
        self, large_scale, tmp_path
    ):
        rows = [(k, "old") for k in [*range(100), *[0, 1, None] * 100]]
        stored = BatchedTable(large_scale, str(tmp_path), KEY_VALUE_SCHEMA, key="k")
        stored.start(lambda: table(large_scale, KEY_VALUE_SCHEMA, rows))
        updates_df = table(large_scale, KEY_VALUE_SCHEMA, [(1, "new"), (2, "new")])
        replaced_df = stored.read(only=updates_df)
        stored.apply(1, lambda: updates_df)
        for df in replaced_df, stored.read():
            assert "Exchange" not in get_operators_above_scan(df, "Bucketed: true")
        assert_rows(replaced_df, [row for row in rows if row[0] in (1, 2)])
        assert_rows(
            stored.read(),
            [(1, "new"), (2, "new"), *(r for r in rows if r[0] not in (1, 2))],
        )

    def test_compaction_limits_directory_count_without_file_listing(
        self, spark, tmp_path, monkeypatch
    ):
        stored = BatchedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
        for batch_id in range(7):
            stored.apply(
                batch_id, partial(table, spark, KEY_VALUE_SCHEMA, [(batch_id, "new")])
            )
            stored.compact(2)
            monkeypatch.setattr(files, "find", pytest.fail)
        monkeypatch.undo()
        df = BatchedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA).read()
        assert len({Path(path).parent for path in df.inputFiles()}) == 3
        assert_rows(df, [(batch_id, "new") for batch_id in range(7)])


def test_bucketed_lookup_matches_left_join(large_scale, tmp_path):
    lookup_df = table(
        large_scale,
        KEY_VALUE_SCHEMA,
        [(k, f"{n}") for n, k in enumerate([*range(50), *[7] * 50])],
    )
    write_bucketed(lookup_df, str(tmp_path / "lookup"), "k")
    bucketed_table = read_bucketed(
        large_scale, KEY_VALUE_SCHEMA, str(tmp_path / "lookup")
    )
    keys_df = table(large_scale, "k int", [(k,) for k in [*range(60), *[3, None] * 50]])
    assert_rows(bucketed_table.look_up(keys_df), keys_df.join(lookup_df, "k", "left"))


def test_upsert_replaces_customer_unless_update_is_older(spark, tmp_path):
    def make_customer(cst_id, name, year, **extra):
        create_date = year and date(year, 1, 1)
        return {
            "cst_id": cst_id,
            "cst_firstname": name,
            "cst_create_date": create_date,
            **extra,
        }

    initial_rows = [
        make_customer(n, "stored", year)
        for n, year in enumerate([2020, 2020, 2020, None])
    ]
    delta_rows = [
        make_customer(n, None, year, delivery_no=1)
        for n, year in enumerate([2020, 2019, None, None, None])
    ]
    result_df = merges.upsert_customers(
        str(tmp_path), *make_feed(spark, "crm_cust_info", initial_rows, delta_rows)
    )
    assert_rows(
        result_df.select("cst_id", "cst_firstname", "delivery_no"),
        [
            (0, None, 1),
            (1, "stored", None),
            (2, "stored", None),
            (3, None, 1),
            (4, None, 1),
        ],
    )


def test_backdated_and_reassigned_versions_leave_no_history_gaps(spark, tmp_path):
    def make_version(prd_id, product_number, year, **extra):
        start = datetime(year, 1, 1)
        return {
            "prd_id": prd_id,
            "prd_key": f"AA-BB-{product_number}",
            "prd_start_dt": start,
            **extra,
        }

    initial_rows = [
        make_version(1, "P", 2020),
        make_version(2, "P", 2022),
        make_version(3, "P", 2024),
    ]
    delta_rows = [
        make_version(4, "P", 2021, delivery_no=1),
        make_version(2, "Q", 2022, delivery_no=2),
    ]
    history_df = merges.merge_product_versions(
        str(tmp_path), *make_feed(spark, "crm_prd_info", initial_rows, delta_rows)
    )
    assert_rows(
        history_df.select("prd_id", "prd_key", "prd_end_dt"),
        [
            (1, "P", date(2020, 12, 31)),
            (4, "P", date(2023, 12, 31)),
            (3, "P", None),
            (2, "Q", None),
        ],
    )


def test_surrogate_keys_are_stable_when_smaller_ids_arrive_later(spark, tmp_path):
    delta_rows = [
        {"cst_id": n, "delivery_no": d}
        for n, d in [(20, 1), (5, 1), (None, 1), (5, 2), (1, 2)]
    ]
    initial_df, delta_df = make_feed(
        spark, "crm_cust_info", [{"cst_id": 20}, {"cst_id": 10}], delta_rows
    )
    merges.extend_customer_keys(
        str(tmp_path), initial_df, delta_df.where("delivery_no = 1")
    )
    keys_df = merges.extend_customer_keys(str(tmp_path), initial_df, delta_df)
    assert_rows(keys_df, [(10, 1, None), (20, 2, None), (5, 3, 1), (1, 4, 2)])


def test_redated_order_restates_both_months_exactly_once_after_restart(
    spark, tmp_path, monkeypatch
):
    def make_line(order_number, order_date, amount, **extra):
        return {
            "sls_ord_num": order_number,
            "sls_order_dt": order_date,
            "sls_sales": amount,
            **extra,
        }

    def interrupt(*_):
        raise KeyboardInterrupt

    initial_rows = [
        make_line("A", 20240105, 10),
        make_line("A", 20240105, 10),
        make_line("B", 20240205, 1),
    ]
    inputs = make_feed(
        spark,
        "crm_sales_details",
        initial_rows,
        [make_line("A", 20240206, 7, delivery_no=1)],
    )
    interrupted = MonthlySales(spark, str(tmp_path))
    monkeypatch.setattr(interrupted.lines, "apply", interrupt)
    with pytest.raises(KeyboardInterrupt):
        interrupted.catch_up(*inputs)

    restarted = MonthlySales(spark, str(tmp_path))
    restarted.catch_up(*inputs)
    january = date(2024, 1, 1)
    february = date(2024, 2, 1)
    assert_rows(
        restarted.restatements(),
        [(1, january, 2, 0, -20, 0, 0), (1, february, 0, 1, 7, 2, 8)],
    )
    assert_rows(restarted.summary(), [(january, 0, 0), (february, 2, 8)])
    assert_rows(restarted.lines.read("sls_ord_num", "sls_sales"), [("A", 7), ("B", 1)])
