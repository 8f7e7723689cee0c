"""Silver layer: clean each source table independently."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, translate, when

from tallyhouse.functions.amounts import repair_amount, repair_price
from tallyhouse.functions.arithmetic import fill_default
from tallyhouse.functions.dates import (
    has_eight_digits,
    null_recent_date,
    parse_int_date,
)
from tallyhouse.functions.text import (
    decode_codes,
    normalize_values,
    strip_chars,
    strip_prefix,
)
from tallyhouse.operators.shaping import (
    add_load_timestamp,
    split_composite_key,
    trim_columns,
)
from tallyhouse.operators.versions import derive_validity, latest_per_key
from tallyhouse.sources.schemas import CLEANED

# Mappings from source system codes to warehouse labels.
MARITAL_STATUSES = {"S": "Single", "M": "Married"}
CRM_GENDERS = {"F": "Female", "M": "Male"}
ERP_GENDERS = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
PRODUCT_LINES = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
COUNTRIES = {"DE": "Germany", "US": "United States", "USA": "United States"}

# Source system key formats.
PRODUCT_KEY_PARTS = {"cat_id": (1, 5), "prd_key": (7, None)}
ERP_CUSTOMER_PREFIX = "NAS"
ERP_CUSTOMER_SEPARATOR = "-"

# Birth dates that imply an age below this are treated as invalid.
MINIMUM_AGE = 12

# Deduplication keeps the customer record that sorts highest by these cleaned columns.
CUSTOMER_PRECEDENCE = (
    "cst_create_date",
    "cst_key",
    "cst_firstname",
    "cst_lastname",
    "cst_marital_status",
    "cst_gndr",
)
# Raw columns that break ties between product versions with the same start date.
VERSION_TIE_BREAKERS = ("prd_id", "prd_nm", "prd_cost", "prd_line")

CUSTOMER_NAME_COLUMNS = ("cst_firstname", "cst_lastname")
SALES_DATE_COLUMNS = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")
SALES_AMOUNT_COLUMNS = ("sls_sales", "sls_quantity", "sls_price")


def standardize_customers(raw: DataFrame) -> DataFrame:
    """Trim names and decode marital status and gender in CRM customer records."""
    return trim_columns(raw, CUSTOMER_NAME_COLUMNS).withColumns(
        {
            "cst_marital_status": decode_codes(
                col("cst_marital_status"), MARITAL_STATUSES
            ),
            "cst_gndr": decode_codes(col("cst_gndr"), CRM_GENDERS),
        }
    )


def clean_customers(raw: DataFrame) -> DataFrame:
    """Return the latest standardized record for each customer ID."""
    return latest_per_key(standardize_customers(raw), ["cst_id"], CUSTOMER_PRECEDENCE)


def close_product_versions(raw: DataFrame) -> DataFrame:
    """Replace unreliable CRM end dates with the day before the next version starts."""
    return derive_validity(
        raw, ["prd_key"], "prd_start_dt", "prd_end_dt", VERSION_TIE_BREAKERS
    )


def split_product_key(df: DataFrame, column: str = "prd_key") -> DataFrame:
    """Split a raw product key into ``cat_id`` (ERP format) and the product number ``prd_key``."""
    split_df = split_composite_key(df, column, PRODUCT_KEY_PARTS)
    return split_df.withColumn("cat_id", translate("cat_id", "-", "_"))


def standardize_products(versions: DataFrame) -> DataFrame:
    """Split the composite product key, default missing costs to 0 and decode the product line."""
    return (
        split_product_key(versions)
        .withColumns(
            {
                "prd_cost": fill_default(col("prd_cost"), 0),
                "prd_line": decode_codes(col("prd_line"), PRODUCT_LINES),
                "prd_start_dt": col("prd_start_dt").cast("date"),
            }
        )
        .select(*CLEANED["crm_prd_info"])
    )


def clean_products(raw: DataFrame) -> DataFrame:
    """Standardize all product versions and rebuild their validity intervals."""
    return standardize_products(close_product_versions(raw))


def build_sales_repair_exprs(strict_dates: bool = False) -> dict[str, Column]:
    """Return the cleaning expressions for raw order lines, keyed by the column they replace."""
    amounts = [col(name) for name in SALES_AMOUNT_COLUMNS]
    return {
        **{
            name: parse_int_date(col(name), strict_dates) for name in SALES_DATE_COLUMNS
        },
        "sls_sales": repair_amount(*amounts),
        "sls_price": repair_price(*amounts),
    }


def clean_sales(
    raw: DataFrame, strict_dates: bool = False, due_on_shipment: bool = False
) -> DataFrame:
    """Parse order line dates and repair amounts and prices. Supports streaming DataFrames.

    ``strict_dates`` raises on an invalid calendar date instead of returning null.
    ``due_on_shipment`` replaces every eight-digit due date with the shipping date.
    """
    repair_exprs = build_sales_repair_exprs(strict_dates)
    if due_on_shipment:
        has_due_date = has_eight_digits(col("sls_due_dt"))
        repair_exprs["sls_due_dt"] = when(has_due_date, repair_exprs["sls_ship_dt"])
    return raw.withColumns(repair_exprs)


def clean_demographics(raw: DataFrame, as_of: datetime) -> DataFrame:
    """Convert ERP IDs to CRM customer numbers, decode gender and nullify too-recent birth dates."""
    return raw.withColumns(
        {
            "cid": strip_prefix(col("cid"), ERP_CUSTOMER_PREFIX),
            "bdate": null_recent_date(col("bdate"), as_of, MINIMUM_AGE),
            "gen": decode_codes(col("gen"), ERP_GENDERS),
        }
    )


def clean_locations(raw: DataFrame) -> DataFrame:
    """Convert ERP IDs to CRM customer numbers and map country codes to names."""
    return raw.withColumns(
        {
            "cid": strip_chars(col("cid"), ERP_CUSTOMER_SEPARATOR),
            "cntry": normalize_values(col("cntry"), COUNTRIES),
        }
    )


def clean_categories(raw: DataFrame) -> DataFrame:
    """Pass the category lookup through unchanged."""
    return raw.select(*CLEANED["erp_px_cat_g1v2"])


def build_silver_table(table: str, raw: DataFrame, as_of: datetime) -> DataFrame:
    """Clean the named bronze table and add ``as_of`` as the load timestamp."""
    cleaners = {
        "crm_cust_info": clean_customers,
        "crm_prd_info": clean_products,
        "crm_sales_details": clean_sales,
        "erp_cust_az12": partial(clean_demographics, as_of=as_of),
        "erp_loc_a101": clean_locations,
        "erp_px_cat_g1v2": clean_categories,
    }
    return add_load_timestamp(cleaners[table](raw), as_of)
