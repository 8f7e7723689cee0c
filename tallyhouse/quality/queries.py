"""Data quality checks and profiles, each taking a session and a warehouse or data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.operators.shaping import union_labelled
from tallyhouse.operators.versions import current_rows
from tallyhouse.plans.gold import SALES_COLUMNS, with_demographics
from tallyhouse.plans.layers import open_layers
from tallyhouse.plans.silver import SALES_AMOUNT_COLUMNS
from tallyhouse.quality import checks, profiles, rules, suites
from tallyhouse.sources.schemas import LAYERS
from tallyhouse.sources.scratch import materialize, new_scratch_path

CODED_COLUMNS = {
    "erp_px_cat_g1v2": ("maintenance",),
    "crm_cust_info": ("cst_marital_status", "cst_gndr"),
    "crm_prd_info": ("prd_line",),
    "erp_cust_az12": ("gen",),
    "erp_loc_a101": ("cntry",),
}


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Find null and duplicate product and customer IDs."""
    return rules.unsound_ids(open_layers(spark, folder))


def check_whitespace(spark: SparkSession, folder: str) -> DataFrame:
    """Find product and customer names with leading or trailing spaces."""
    return rules.padded_names(open_layers(spark, folder))


def check_non_negative(spark: SparkSession, folder: str) -> DataFrame:
    """Find product versions with a negative or null cost, before and after cleaning."""
    return rules.bad_costs(open_layers(spark, folder))


def check_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Find product versions that end before they start, before and after cleaning."""
    return rules.inverted_intervals(open_layers(spark, folder))


def check_int_date(spark: SparkSession, folder: str) -> DataFrame:
    """Find raw order line dates that are zero, the wrong length or out of range."""
    return rules.implausible_sales_dates(open_layers(spark, folder))


def check_date_order(spark: SparkSession, folder: str) -> DataFrame:
    """Find cleaned order lines whose order date is after the shipping or due date."""
    return rules.orders_after_shipment(open_layers(spark, folder))


def check_date_range(spark: SparkSession, folder: str) -> DataFrame:
    """Find ERP customers whose birth date is outside the plausible range."""
    return rules.implausible_birth_dates(open_layers(spark, folder))


def check_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Find amounts, quantities and prices that are inconsistent or non-positive after repair."""
    return rules.inconsistent_amounts(open_layers(spark, folder))


def check_key_match(spark: SparkSession, folder: str) -> DataFrame:
    """Find ERP demographics rows whose customer number has no match in the CRM."""
    return rules.unknown_erp_customers(open_layers(spark, folder))


def check_join_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Find customers duplicated in the dimension by fan-out from the two ERP lookup joins."""
    return rules.multiplied_customers(open_layers(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find fact rows missing a customer or product, with the other dimension's attributes."""
    layers = open_layers(spark, folder)
    fact_df = layers.gold("fact_sales")
    return checks.check_foreign_keys(
        fact_df, rules.get_referenced_dimensions(layers), trust_keys=layers.is_derived
    )


def silver_quality_suite(
    spark: SparkSession, folder: str, findings: str | None = None
) -> DataFrame:
    """Run all bronze and silver checks, writing violations to ``findings`` or a scratch path."""
    findings = findings or new_scratch_path(spark, "findings")
    return suites.run_silver_suite(spark, open_layers(spark, folder), findings)


def gold_quality_suite(
    spark: SparkSession, folder: str, findings: str | None = None
) -> DataFrame:
    """Run all star schema checks, writing violations to ``findings`` or a scratch path."""
    findings = findings or new_scratch_path(spark, "findings")
    return suites.run_gold_suite(spark, open_layers(spark, folder), findings)


def source_link_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find missing or duplicate join keys on either side of each join between source tables."""
    read_silver = open_layers(spark, folder).silver
    sales_df = read_silver("crm_sales_details")
    customers_df = materialize(read_silver("crm_cust_info"))
    products_df = materialize(current_rows(read_silver("crm_prd_info"), "prd_end_dt"))
    join_specs = {
        "sales_customer": (sales_df, "sls_cust_id", customers_df, "cst_id"),
        "sales_product": (sales_df, "sls_prd_key", products_df, "prd_key"),
        "customer_demographics": (
            customers_df,
            "cst_key",
            read_silver("erp_cust_az12"),
            "cid",
        ),
        "customer_location": (
            customers_df,
            "cst_key",
            read_silver("erp_loc_a101"),
            "cid",
        ),
        "product_category": (
            products_df,
            "cat_id",
            read_silver("erp_px_cat_g1v2"),
            "id",
        ),
    }
    audits = {name: checks.audit_join_keys(*spec) for name, spec in join_specs.items()}
    return union_labelled("link_name", audits)


def source_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct combination of CRM and ERP gender with its resolved value."""
    read_silver = open_layers(spark, folder).silver
    return (
        with_demographics(read_silver("crm_cust_info"), read_silver("erp_cust_az12"))
        .select("cst_gndr", "gen", col("gender").alias("new_gen"))
        .distinct()
        .orderBy("cst_gndr", "gen")
    )


def repair_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Preview amounts and prices before and after repair, for bronze and silver order lines."""
    return rules.inspect_bronze_and_silver(
        open_layers(spark, folder),
        "crm_sales_details",
        lambda df: profiles.preview_repairs(df, *SALES_AMOUNT_COLUMNS),
    )


def value_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Return value counts for the raw coded columns and the customer dimension's country."""
    layers = open_layers(spark, folder)
    domains = {
        table: profiles.profile_value_domains(layers.bronze(table), columns)
        for table, columns in CODED_COLUMNS.items()
    }
    countries_df = profiles.profile_value_domains(
        layers.customers.select("country"), ["country"]
    )
    return union_labelled("table_name", {**domains, "dim_customers": countries_df})


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the column and row counts of every bronze, silver and gold table."""
    layers = open_layers(spark, folder)
    readers = {"bronze": layers.bronze, "silver": layers.silver, "gold": layers.gold}
    layer_profiles = {
        layer: profiles.profile_tables(
            {name: read(name) for name in LAYERS[layer]}, False
        )
        for layer, read in readers.items()
    }
    return union_labelled("layer", layer_profiles)


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position, data type and null count of every column in the star schema."""
    read_gold = open_layers(spark, folder).gold
    tables = ("fact_sales", "dim_customers", "dim_products")
    return union_labelled(
        "table_name", {t: profiles.profile_columns(read_gold(t)) for t in tables}
    )


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile sales totals across layers to show the effect of repairs and join fan-out."""
    layers = open_layers(spark, folder)
    return profiles.reconcile_sales(
        {
            "bronze": layers.bronze("crm_sales_details").withColumnsRenamed(
                SALES_COLUMNS
            ),
            "silver": layers.silver("crm_sales_details").withColumnsRenamed(
                SALES_COLUMNS
            ),
            "gold": layers.star.sales(
                "order_number", "order_date", "sales_amount", "quantity"
            ),
        }
    )
