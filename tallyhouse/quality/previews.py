"""Preview the effect of each cleaning rule on a warehouse or data folder.

Use these before a load, or after changing a rule. Column-level rules list each distinct raw
value with its cleaned value and ``row_count``; row-level rules return the resulting rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallyhouse.functions import amounts, arithmetic, dates, text
from tallyhouse.operators import shaping, versions
from tallyhouse.plans import silver
from tallyhouse.plans.gold import with_demographics
from tallyhouse.plans.layers import open_layers

# Maps each coded column to its source table and code-to-label mapping.
_CODE_MAPPINGS = {
    "cst_marital_status": ("crm_cust_info", silver.MARITAL_STATUSES),
    "cst_gndr": ("crm_cust_info", silver.CRM_GENDERS),
    "prd_line": ("crm_prd_info", silver.PRODUCT_LINES),
    "gen": ("erp_cust_az12", silver.ERP_GENDERS),
}


def _counted(rows: DataFrame, *columns: Column | str) -> DataFrame:
    return rows.groupBy(*columns).agg(count("*").alias("row_count"))


def _preview_rule(
    rows: DataFrame, column: str, rule: Callable[..., Column], *args
) -> DataFrame:
    """Return each distinct ``raw_value`` of a column with the ``clean_value`` a rule produces."""
    raw_value = col("raw_value")
    counts_df = _counted(rows, col(column).alias("raw_value"))
    return counts_df.select(
        raw_value, rule(raw_value, *args).alias("clean_value"), "row_count"
    )


def trim_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Preview customer names before and after trimming."""
    raw_df = open_layers(spark, folder).bronze("crm_cust_info")
    names_df = raw_df.unpivot(
        [], list(silver.CUSTOMER_NAME_COLUMNS), "column_name", "raw_value"
    )
    preview_df = names_df.withColumn("clean_value", col("raw_value"))
    return _counted(
        shaping.trim_columns(preview_df, ["clean_value"]), *preview_df.columns
    )


def decode_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the label for each marital status, gender and product line code."""
    read_bronze = open_layers(spark, folder).bronze
    previews = {
        column: _preview_rule(read_bronze(table), column, text.decode_codes, labels)
        for column, (table, labels) in _CODE_MAPPINGS.items()
    }
    return shaping.union_labelled("column_name", previews)


def normalize_values(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the normalized country name for each raw value."""
    raw_df = open_layers(spark, folder).bronze("erp_loc_a101")
    return _preview_rule(raw_df, "cntry", text.normalize_values, silver.COUNTRIES)


def fill_default(spark: SparkSession, folder: str) -> DataFrame:
    """Preview product costs before and after filling nulls with 0."""
    raw_df = open_layers(spark, folder).bronze("crm_prd_info")
    return _preview_rule(raw_df, "prd_cost", arithmetic.fill_default, 0)


def parse_int_date(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the parsed value of each integer date in the order lines (null if invalid)."""
    raw_df = open_layers(spark, folder).bronze("crm_sales_details")
    previews = {
        name: _preview_rule(raw_df, name, dates.parse_int_date)
        for name in silver.SALES_DATE_COLUMNS
    }
    return shaping.union_labelled("column_name", previews)


def strip_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Preview ERP demographics customer numbers before and after stripping the prefix."""
    raw_df = open_layers(spark, folder).bronze("erp_cust_az12")
    return _preview_rule(raw_df, "cid", text.strip_prefix, silver.ERP_CUSTOMER_PREFIX)


def strip_chars(spark: SparkSession, folder: str) -> DataFrame:
    """Preview ERP location customer numbers before and after stripping dashes."""
    raw_df = open_layers(spark, folder).bronze("erp_loc_a101")
    return _preview_rule(raw_df, "cid", text.strip_chars, silver.ERP_CUSTOMER_SEPARATOR)


def null_recent_date(spark: SparkSession, folder: str) -> DataFrame:
    """Preview birth dates before and after setting implausibly recent ones to null."""
    layers = open_layers(spark, folder)
    raw_df = layers.bronze("erp_cust_az12")
    return _preview_rule(
        raw_df, "bdate", dates.null_recent_date, layers.as_of, silver.MINIMUM_AGE
    )


def _preview_repair(
    spark: SparkSession, folder: str, repair: Callable[..., Column]
) -> DataFrame:
    raw_df = open_layers(spark, folder).bronze("crm_sales_details")
    repaired = repair(*map(col, silver.SALES_AMOUNT_COLUMNS)).alias("clean_value")
    return _counted(raw_df, *silver.SALES_AMOUNT_COLUMNS).select(
        *silver.SALES_AMOUNT_COLUMNS, repaired, "row_count"
    )


def repair_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the repaired amount for each raw combination of amount, quantity and price."""
    return _preview_repair(spark, folder, amounts.repair_amount)


def repair_price(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the repaired price for each raw combination of amount, quantity and price."""
    return _preview_repair(spark, folder, amounts.repair_price)


def split_composite_key(spark: SparkSession, folder: str) -> DataFrame:
    """Preview how each raw product key splits into a category and a product number."""
    raw_df = open_layers(spark, folder).bronze("crm_prd_info")
    keys_df = _counted(raw_df, col("prd_key").alias("raw_value"))
    return silver.split_product_key(keys_df, "raw_value")


def prefer_source(spark: SparkSession, folder: str) -> DataFrame:
    """Preview customers whose gender is unknown in the CRM and falls back to the ERP value."""
    read_silver = open_layers(spark, folder).silver
    customers_df = with_demographics(
        read_silver("crm_cust_info"), read_silver("erp_cust_az12")
    )
    return _counted(
        customers_df.where(col("gender") != col("cst_gndr")), "customer_id", "gender"
    )


def latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Preview customer records dropped by deduplication: superseded, duplicate or missing an ID."""
    raw_df = open_layers(spark, folder).bronze("crm_cust_info")
    input_df = silver.standardize_customers(raw_df).withColumn("row_count", lit(1))
    deduplicated_df = silver.clean_customers(raw_df).withColumn("row_count", lit(-1))
    diff_df = (
        input_df.union(deduplicated_df)
        .groupBy(*raw_df.columns)
        .agg(F.sum("row_count").alias("row_count"))
    )
    return diff_df.where(col("row_count") > 0)


def derive_validity(spark: SparkSession, folder: str) -> DataFrame:
    """Preview each product version's CRM end date and the one derived from the next version."""
    raw_df = open_layers(spark, folder).bronze("crm_prd_info")
    tie_breakers = [*silver.VERSION_TIE_BREAKERS, "prd_end_dt"]
    versions_df = versions.derive_validity(
        raw_df, ["prd_key"], "prd_start_dt", "derived_end_dt", tie_breakers
    )
    return versions_df.select(
        "prd_id", "prd_key", "prd_start_dt", "prd_end_dt", "derived_end_dt"
    )


def current_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the product versions treated as current, including those with a CRM end date."""
    versions_df = derive_validity(spark, folder)
    return versions.current_rows(versions_df, "derived_end_dt").drop("derived_end_dt")
