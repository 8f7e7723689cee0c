"""Data quality rules that apply the generic checks to specific warehouse tables and columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.functions.text import UNKNOWN, strip_prefix
from tallyhouse.operators.shaping import union_labelled
from tallyhouse.plans import silver
from tallyhouse.plans.gold import with_demographics
from tallyhouse.plans.layers import Layers
from tallyhouse.quality import checks
from tallyhouse.sources.schemas import LOAD_TIMESTAMP_COLUMN

PRIMARY_KEYS = {"crm_prd_info": "prd_id", "crm_cust_info": "cst_id"}
FOREIGN_KEYS = {"customer_key": "dim_customers", "product_key": "dim_products"}
NAME_COLUMNS = {
    "crm_prd_info": ("prd_nm",),
    "crm_cust_info": silver.CUSTOMER_NAME_COLUMNS,
}


def inspect_bronze_and_silver(
    layers: Layers, table: str, check: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run ``check`` on a table in bronze and silver and union the results, tagged by ``layer``."""
    results = {
        "bronze": check(layers.bronze(table)),
        "silver": check(layers.silver(table)),
    }
    return union_labelled("layer", results)


def get_referenced_dimensions(layers: Layers) -> dict[str, DataFrame]:
    """Map each foreign key of the fact table to the dimension it references."""
    return {key: layers.gold(table) for key, table in FOREIGN_KEYS.items()}


def unsound_ids(layers: Layers) -> DataFrame:
    """Find null and duplicate IDs in the raw product and customer tables."""
    violations = {
        table: checks.check_primary_key(layers.bronze(table), [key]).toDF(
            "key_value", "row_count"
        )
        for table, key in PRIMARY_KEYS.items()
    }
    return union_labelled("table_name", violations)


def padded_names(layers: Layers) -> DataFrame:
    """Find raw product and customer names with leading or trailing spaces."""
    violations = {
        table: checks.check_whitespace(layers.bronze(table), columns)
        for table, columns in NAME_COLUMNS.items()
    }
    return union_labelled("table_name", violations)


def bad_costs(layers: Layers) -> DataFrame:
    """Find product versions with a negative or null cost."""

    def check_costs(df: DataFrame) -> DataFrame:
        return checks.check_non_negative(df, "prd_cost").select(
            "prd_id", "prd_key", "prd_cost"
        )

    return inspect_bronze_and_silver(layers, "crm_prd_info", check_costs)


def inverted_intervals(layers: Layers) -> DataFrame:
    """Find product versions that end before they start."""
    interval_cols = ("prd_start_dt", "prd_end_dt")

    def check_validity_dates(df: DataFrame) -> DataFrame:
        date_cols = (col(name).cast("date") for name in interval_cols)
        return checks.check_interval(df, *interval_cols).select(
            "prd_id", "prd_key", *date_cols
        )

    return inspect_bronze_and_silver(layers, "crm_prd_info", check_validity_dates)


def implausible_sales_dates(layers: Layers) -> DataFrame:
    """Find raw order line dates that are zero, the wrong length or out of range."""
    raw_df = layers.bronze("crm_sales_details")
    return checks.check_int_date(
        raw_df, silver.SALES_DATE_COLUMNS, keep=["sls_ord_num"]
    )


def orders_after_shipment(layers: Layers) -> DataFrame:
    """Find cleaned order lines whose order date is after the shipping or due date."""
    sales_df = layers.silver("crm_sales_details").drop(LOAD_TIMESTAMP_COLUMN)
    return checks.check_date_order(
        sales_df, "sls_order_dt", ["sls_ship_dt", "sls_due_dt"]
    )


def implausible_birth_dates(layers: Layers) -> DataFrame:
    """Find raw ERP customers whose birth date is outside the plausible range."""
    raw_df = layers.bronze("erp_cust_az12")
    min_date = checks.EARLIEST_BIRTH_DATE
    return checks.check_date_range(
        raw_df, "bdate", min_date, layers.as_of, silver.MINIMUM_AGE
    )


def inconsistent_amounts(layers: Layers) -> DataFrame:
    """Find amounts, quantities and prices that are still invalid after repair."""
    return checks.check_amounts(
        layers.silver("crm_sales_details"), *silver.SALES_AMOUNT_COLUMNS
    )


def unknown_erp_customers(layers: Layers) -> DataFrame:
    """Find ERP demographics rows with no CRM match, even after stripping a doubled prefix."""
    demographics_df = layers.silver("erp_cust_az12").select(
        col("cid").alias("old_cid"),
        strip_prefix(col("cid"), silver.ERP_CUSTOMER_PREFIX).alias("cid"),
        "bdate",
        "gen",
    )
    return checks.check_key_match(
        demographics_df, "cid", layers.silver("crm_cust_info"), "cst_key"
    )


def multiplied_customers(layers: Layers) -> DataFrame:
    """Find customers that fan out to multiple dimension rows because of duplicate ERP keys."""
    erp_lookups = [
        (layers.silver(table), "cid") for table in ("erp_cust_az12", "erp_loc_a101")
    ]
    customers_df = layers.silver("crm_cust_info").select("cst_id", "cst_key")
    return checks.check_join_fanout(customers_df, "cst_key", erp_lookups).drop(
        "cst_key"
    )


def contradicting_genders(layers: Layers) -> DataFrame:
    """Find customers whose CRM and ERP genders are both known but conflict."""
    crm_gender = col("cst_gndr")
    erp_gender = col("gen")
    return (
        with_demographics(
            layers.silver("crm_cust_info"), layers.silver("erp_cust_az12")
        )
        .where(
            (crm_gender != erp_gender)
            & (crm_gender != UNKNOWN)
            & (erp_gender != UNKNOWN)
        )
        .select("customer_id", crm_gender, erp_gender)
        .distinct()
    )
