"""Tests for live warehouse recovery from a mid-delivery failure, in batch and streaming modes."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.analytics import queries
from tallyhouse.incremental.gold import IncrementalReport
from tallyhouse.incremental.live import LiveWarehouse
from tallyhouse.plans.layers import DerivedLayers, open_layers
from tallyhouse.quality.profiles import profile_surrogate_keys
from tallyhouse.sources.inputs import DEFAULT_AS_OF, DELIVERY_TABLES
from tallyhouse.sources.schemas import GOLD, INPUTS
from tallyhouse.streaming.warehouse import start_landing_ingestion
from tests.support import assert_rows, collect_rows, table


def make_customer(cst_id, cst_key, **extra):
    return {"cst_id": cst_id, "cst_key": cst_key, **extra}


def version(prd_id, prd_key, year, **extra):
    return {
        "prd_id": prd_id,
        "prd_key": prd_key,
        "prd_start_dt": datetime(year, 1, 1),
        **extra,
    }


def make_order_line(order_number, cst_id, prd_key, amount, **extra):
    columns = "sls_ord_num", "sls_cust_id", "sls_prd_key", "sls_sales", "sls_order_dt"
    return {
        **dict(zip(columns, (order_number, cst_id, prd_key, amount, 20250101))),
        **extra,
    }


RAW_ROWS = {
    "crm_cust_info": [make_customer(5, "TWICE"), make_customer(7, "K7")],
    "erp_loc_a101": [("TWICE", "DE"), ("TWICE", "US")],
    "crm_prd_info": [
        version(1, "AA-BB-P", 2020),
        version(2, "AA-BB-Q", 2021),
        version(9, None, 2022),
    ],
    "crm_sales_details": [
        *[make_order_line("A", 5, "p", 1)] * 2,
        make_order_line("B", 3, "Q", 10),
        make_order_line(None, 3, "R", 100),
        make_order_line("C", 7, "P", 1000),
    ],
    # One of customer 5's dimension rows is deleted, then restored; customer 3 is late-arriving.
    "crm_cust_delta": [
        make_customer(5, "K5", delivery_no=1),
        make_customer(3, "K3", delivery_no=1),
        make_customer(5, "TWICE", delivery_no=4),
    ],
    # Version 2 is reassigned to product R, so Q is missing until it receives a new version.
    "crm_prd_delta": [
        version(2, "AA-BB-R", 2019, delivery_no=1),
        version(3, "CC-DD-q", 2018, delivery_no=4),
    ],
    "crm_sales_delta": [
        make_order_line("C", None, "P", 2000, delivery_no=1),
        make_order_line(None, 3, "R", 200, delivery_no=4),
        make_order_line("B", 3, "Q", 10, delivery_no=4),
    ],
}

# Rows written to the landing directory just before the last delivery, which supersedes them all.
SUPERSEDED_ROWS = {
    "crm_cust_info": [make_customer(5, "WRONG")],
    "crm_prd_info": [version(3, "ZZ-ZZ-Z", 2023)],
    "crm_sales_details": [make_order_line("B", 7, "P", 999)],
}


@pytest.fixture(scope="module", params=["numbered", "streamed"])
def followed(request, spark, tmp_path_factory):
    """Fail and retry the last delivery; return the warehouse root and the pre-retry fact rows.

    The last delivery arrives as a numbered batch, like the first, or as landing directory files.
    """
    root = str(tmp_path_factory.mktemp("live"))
    landing_dir = str(tmp_path_factory.mktemp("landing"))
    original_apply = IncrementalReport.apply

    def read_raw(name):
        return table(spark, INPUTS[name], RAW_ROWS.get(name, []))

    def run_batch(predicate="true"):
        deliveries = {
            source: read_raw(delta).where(predicate)
            for source, delta in DELIVERY_TABLES.items()
        }
        LiveWarehouse(spark, root, "live_").catch_up(
            read_raw, deliveries, DEFAULT_AS_OF
        )

    def run_stream():
        start_landing_ingestion(
            LiveWarehouse(spark, root, "live_"), landing_dir
        ).awaitTermination()
        with pytest.raises(ValueError, match="follows a stream"):
            run_batch()

    def failing_apply(report, batch_id, *args):
        if batch_id > 1:
            raise OSError("power cut")
        original_apply(report, batch_id, *args)

    catch_up = run_stream if request.param == "streamed" else run_batch
    if catch_up is run_stream:
        run_batch("delivery_no = 1")
        for source, delta in DELIVERY_TABLES.items():
            updates_df = read_raw(delta).where("delivery_no = 4").drop("delivery_no")
            for df in table(spark, INPUTS[source], SUPERSEDED_ROWS[source]), updates_df:
                df.write.parquet(f"{landing_dir}/{source}", mode="append")
    expect_failure = pytest.raises(
        (OSError, StreamingQueryException), match="power cut"
    )
    with pytest.MonkeyPatch.context() as patch, expect_failure:
        patch.setattr(IncrementalReport, "apply", failing_apply)
        catch_up()
    LiveWarehouse(spark, root, "stuck_").register()
    rows_after_failure = collect_rows(
        spark.sql(
            "SELECT customer_key, product_key, sales_amount FROM stuck_fact_sales"
        )
    )
    catch_up()
    return root, rows_after_failure


def test_partially_applied_delivery_is_not_visible(followed):
    assert sorted(followed[1], key=lambda row: row[2]) == [
        (1, 1, 1),
        (1, 1, 1),
        (4, None, 10),
        (4, 4, 100),
        (None, 1, 2000),
    ]


def test_surrogate_keys_are_stable_across_delete_and_reinsert(spark, followed):
    profile_df = profile_surrogate_keys(lambda name: spark.table(f"live_{name}"))
    assert_rows(
        profile_df.select(
            "table_name", "surrogate_key", "source_id", "fact_rows", "total_sales"
        ),
        [
            ("dim_customers", 1, 5, 2, 2),
            ("dim_customers", 2, 5, 2, 2),
            ("dim_customers", 3, 7, 0, None),
            ("dim_customers", 4, 3, 3, 310),
            ("dim_customers", None, None, 1, 2000),
            ("dim_products", 1, 1, 5, 2004),
            ("dim_products", 2, 3, 1, 10),
            ("dim_products", 3, 9, 0, None),
            ("dim_products", 4, 2, 2, 300),
        ],
    )


def test_gold_matches_full_rebuild_except_for_surrogate_keys(spark, followed):
    live = open_layers(spark, followed[0])
    rebuilt = DerivedLayers(live.bronze, live.as_of, live.silver)
    for name in GOLD:
        assert_rows(
            *(
                layers.gold(name).drop("customer_key", "product_key")
                for layers in (live, rebuilt)
            )
        )


def test_analytics_queries_can_read_live_warehouse(spark, followed):
    assert_rows(queries.total_sales(spark, followed[0]), [(2314,)])
