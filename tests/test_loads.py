"""Tests for loading a warehouse from CSV files: failures, resumption, reloads and publishing."""

from datetime import datetime
from typing import NamedTuple

import pytest

from tallyhouse.analytics.measures import sales_breakdown
from tallyhouse.jobs import layers as loads
from tallyhouse.jobs.load import Load, LoadError
from tallyhouse.plans.layers import StoredLayers, open_layers
from tallyhouse.quality.profiles import profile_bronze_tables
from tallyhouse.sources.load_log import read_log
from tallyhouse.sources.schemas import BRONZE, LAYERS
from tallyhouse.sources.warehouse import TemporaryWarehouse, Warehouse
from tests.sample_extracts import write_extracts
from tests.support import assert_rows, collect_rows

AS_OF = datetime(2025, 6, 30, 23, 59, 59, 123)
EXPECTED_BREAKDOWN = [
    ("Germany", "Female", "Camping", 2, 1, 200),
    ("n/a", "Male", None, 1, 1, 7),
]


class ResumedLoad(NamedTuple):
    source: str
    warehouse: Warehouse
    error: LoadError
    versions_after_stop: dict


def get_bronze_versions(warehouse):
    return {name: warehouse.current_version("bronze", name) for name in BRONZE}


def get_sales_breakdown(warehouse):
    return sales_breakdown(
        StoredLayers(warehouse).star, ["country", "gender", "product_categories"]
    )


@pytest.fixture(scope="module")
def resumed(spark, tmp_path_factory):
    """Run a refresh that fails on a missing extract, then add the extract and resume."""
    base_dir = tmp_path_factory.mktemp("loads") / "it's 100% odd"
    source = write_extracts(base_dir / "[in]", leave_out="source_erp/CUST_AZ12.csv")
    interrupted = Warehouse(spark, str(base_dir / "out"), "shop_")
    with pytest.raises(LoadError) as exc_info:
        loads.refresh_warehouse(source, interrupted, AS_OF, load_id="monday")
    versions = get_bronze_versions(interrupted)
    write_extracts(base_dir / "[in]")
    restarted = Warehouse(spark, str(base_dir / "out"), "shop_")
    loads.refresh_warehouse(source, restarted, load_id="monday")
    return ResumedLoad(source, restarted, exc_info.value, versions)


def test_load_fails_fast_and_resumes_from_failed_table(resumed):
    log_df = read_log(resumed.warehouse).where(
        "load_id = 'monday' AND layer = 'bronze'"
    )
    first_attempt = zip(
        ["loaded"] * 3 + ["failed", "skipped", "skipped", "failed"],
        [2, 1, 3] + [None] * 4,
    )
    second_attempt = zip(["kept"] * 3 + ["loaded"] * 4, [2, 1, 3, 1, 2, 1, 10])
    expected = [
        (attempt, name, *outcome)
        for attempt, outcomes in [(1, first_attempt), (2, second_attempt)]
        for name, outcome in zip([*BRONZE, "total"], outcomes)
    ]
    assert_rows(log_df.select("attempt", "table_name", "status", "row_count"), expected)
    assert_rows(
        log_df.where("error IS NOT NULL").select("table_name"), [("erp_cust_az12",)]
    )
    assert "bronze.erp_cust_az12" in str(resumed.error)


def test_resume_does_not_rewrite_completed_tables(resumed):
    completed = {
        name: version
        for name, version in resumed.versions_after_stop.items()
        if version
    }
    assert list(completed) == list(BRONZE)[:3]
    assert completed.items() <= get_bronze_versions(resumed.warehouse).items()


def test_resumed_load_preserves_as_of_timestamp(spark, resumed):
    layers = open_layers(spark, resumed.warehouse.root)
    assert layers.as_of == AS_OF
    assert_rows(layers.silver("erp_px_cat_g1v2").select("dwh_create_date"), [(AS_OF,)])
    with pytest.raises(ValueError, match="was begun as of"):
        Load(resumed.warehouse, datetime(2030, 1, 1), load_id="monday")


def test_rejected_lines_are_quarantined(resumed):
    counts = [(2, 1, 1), (1, 0, 1), (3, 1, 3), (1, 0, 0), (2, 0, 1), (1, 0, 0)]
    assert_rows(
        profile_bronze_tables(resumed.warehouse),
        [(t, *c) for t, c in zip(BRONZE, counts)],
    )
    rejected_df = resumed.warehouse.table("quarantine", "crm_sales_details")
    assert_rows(rejected_df.select("line_no", "reason"), [(4, "bad_value")])


def test_all_tables_are_registered_with_declared_schemas(spark, resumed):
    for layer in ("bronze", "silver", "gold"):
        for name, schema in LAYERS[layer].items():
            assert spark.table(f"shop_{layer}.{name}").dtypes == list(schema.items())
    report_df = spark.sql(
        "SELECT customer_name, age, total_sales FROM shop_gold.report_customers"
    )
    assert_rows(report_df, [("Ann Lee", 45, 200)])
    assert spark.table("shop_bronze.crm_sales_details").count() == 3
    assert spark.table("shop_quarantine.erp_loc_a101").count() == 0


def test_register_all_discovers_tables_from_storage(spark, resumed):
    Warehouse(spark, resumed.warehouse.root, "second_").register_all()
    assert_rows(
        spark.table("second_gold.fact_sales"), spark.table("shop_gold.fact_sales")
    )


def test_rejects_catalog_prefix_used_by_another_warehouse(spark, resumed, tmp_path):
    df = resumed.warehouse.table("silver", "erp_loc_a101")
    with pytest.raises(ValueError, match="choose another prefix"):
        Warehouse(spark, str(tmp_path), "shop_").full_refresh(
            "silver", "erp_loc_a101", df.limit(0)
        )
    assert_rows(spark.table("shop_silver.erp_loc_a101"), df)


def test_failed_write_preserves_previous_table_version(resumed):
    versions_before = get_bronze_versions(resumed.warehouse)
    with pytest.raises(LoadError, match="bronze.crm_cust_info"):
        loads.load_bronze(Load(resumed.warehouse), resumed.source, strict=True)
    assert get_bronze_versions(resumed.warehouse) == versions_before
    assert resumed.warehouse.table("bronze", "crm_cust_info").count() == 2


def test_gold_publish_is_atomic(spark, resumed):
    warehouse = resumed.warehouse
    rows_before = collect_rows(spark.table("shop_gold.dim_customers"))

    def read_truncated_or_fail(name):
        if name == "crm_prd_info":
            raise OSError("unreadable")
        return warehouse.table("silver", name).limit(1)

    with pytest.raises(LoadError, match="gold.dim_products: OSError: unreadable"):
        loads.publish_gold(Load(warehouse), read_truncated_or_fail)
    assert_rows(warehouse.table("gold", "dim_customers"), rows_before)
    assert_rows(spark.table("shop_gold.dim_customers"), rows_before)
    assert_rows(get_sales_breakdown(warehouse), EXPECTED_BREAKDOWN)


def test_reload_replaces_catalog_table_contents(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), "twice_")
    extract_path = tmp_path / "locations.csv"
    for country in ("Peru", "Chile"):
        extract_path.write_text(f"header\nK1,{country}\nnot a location: {country}")
        loads.ingest_extract(
            warehouse, "erp_loc_a101", str(tmp_path), {"erp_loc_a101": "*.CSV"}
        )
        assert_rows(
            spark.table(warehouse.name("bronze", "erp_loc_a101")), [("K1", country)]
        )
        rejected_df = spark.table(warehouse.name("quarantine", "erp_loc_a101")).select(
            "line_text"
        )
        assert_rows(rejected_df, [(f"not a location: {country}",)])
    assert warehouse.superseded() == [f"{warehouse.root}/bronze/erp_loc_a101/000000001"]


def test_rejects_root_with_wildcards_before_writing(spark, tmp_path):
    with pytest.raises(ValueError, match="wildcard"):
        Warehouse(spark, str(tmp_path / "[out]")).full_refresh(
            "silver", "erp_loc_a101", spark.range(1)
        )
    assert not list(tmp_path.iterdir())


def test_reading_unloaded_table_raises(spark):
    with pytest.raises(LookupError, match="has not been loaded"):
        TemporaryWarehouse(spark).table("silver", "crm_cust_info")
