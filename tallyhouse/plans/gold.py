"""Gold layer: join CRM and ERP data into two dimensions and a fact table.

The sources do not enforce key constraints, and the star schema does not mask violations: a join key
with multiple matches fans out, and an unmatched row is kept with nulls. Quality checks report both.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit, nullif

from tallyhouse.functions.text import UNKNOWN, match_key, prefer_source
from tallyhouse.operators.joins import Lookup, join_lookups
from tallyhouse.operators.versions import current_rows, last_per_group
from tallyhouse.plans.star import DerivedDimension, StarSchema
from tallyhouse.sources.schemas import GOLD

# Silver-to-gold name mappings for pass-through columns.
CUSTOMER_COLUMNS = {
    "cst_id": "customer_id",
    "cst_key": "customer_number",
    "cst_firstname": "first_name",
    "cst_lastname": "last_name",
    "cntry": "country",
    "cst_marital_status": "marital_status",
    "bdate": "birthdate",
    "cst_create_date": "create_date",
}
PRODUCT_COLUMNS = {
    "prd_id": "product_id",
    "prd_key": "product_number",
    "prd_nm": "product_name",
    "cat_id": "category_id",
    "cat": "product_categories",
    "subcat": "subcategories",
    "prd_cost": "cost",
    "prd_line": "product_line",
    "prd_start_dt": "start_date",
}
SALES_COLUMNS = {
    "sls_ord_num": "order_number",
    "sls_order_dt": "order_date",
    "sls_ship_dt": "shipping_date",
    "sls_due_dt": "due_date",
    "sls_sales": "sales_amount",
    "sls_quantity": "quantity",
    "sls_price": "price",
}

# Sort order for assigning surrogate keys. Only identical rows can tie on these columns.
CUSTOMER_KEY_ORDER = ("customer_id", "country", "gender", "birthdate")
PRODUCT_KEY_ORDER = (
    "start_date",
    "product_number",
    "product_id",
    "product_name",
    "category_id",
    "product_categories",
    "subcategories",
    "maintenance",
    "cost",
    "product_line",
)

_JOIN_KEY = "_match"
CUSTOMER_JOIN_KEY = "_customer"
PRODUCT_JOIN_KEY = "_product"


def _build_lookup(df: DataFrame, key: str, *columns: str) -> Lookup:
    return Lookup(df.select(match_key(key).alias(_JOIN_KEY), *columns), _JOIN_KEY)


def _attribute_columns(table: str) -> list[str]:
    return list(GOLD[table])[1:]


def _join_erp_attributes(
    customers: DataFrame, demographics: DataFrame, *extra_lookups: Lookup
) -> DataFrame:
    joined = join_lookups(
        customers.withColumn(_JOIN_KEY, match_key("cst_key")),
        _build_lookup(demographics, "cid", "bdate", "gen"),
        *extra_lookups,
    )
    gender = prefer_source(col("cst_gndr"), col("gen"))
    return (
        joined.withColumn("gender", gender)
        .withColumnsRenamed(CUSTOMER_COLUMNS)
        .drop(_JOIN_KEY)
    )


def with_demographics(customers: DataFrame, demographics: DataFrame) -> DataFrame:
    """Join ERP demographics to customers, using gold column names but no surrogate key or country.

    ``gender`` uses the CRM ``cst_gndr`` when known and falls back to the ERP ``gen``.
    """
    return _join_erp_attributes(customers, demographics)


def build_customer_attributes(
    customers: DataFrame, demographics: DataFrame, locations: DataFrame
) -> DataFrame:
    """Build the customer dimension attributes, without the surrogate key."""
    joined = _join_erp_attributes(
        customers, demographics, _build_lookup(locations, "cid", "cntry")
    )
    return joined.select(*_attribute_columns("dim_customers"))


def build_product_attributes(versions: DataFrame, categories: DataFrame) -> DataFrame:
    """Join current product versions to their categories, without assigning a surrogate key."""
    joined = join_lookups(
        current_rows(versions, "prd_end_dt").withColumn(_JOIN_KEY, match_key("cat_id")),
        _build_lookup(categories, "id", "cat", "subcat", "maintenance"),
    )
    return joined.withColumnsRenamed(PRODUCT_COLUMNS).select(
        *_attribute_columns("dim_products")
    )


def build_customer_dimension(
    read_silver: Callable[[str], DataFrame],
) -> DerivedDimension:
    """Build the customer dimension from the tables that ``read_silver`` returns by name."""
    return DerivedDimension(
        lambda: build_customer_attributes(
            read_silver("crm_cust_info"),
            read_silver("erp_cust_az12"),
            read_silver("erp_loc_a101"),
        ),
        columns=list(GOLD["dim_customers"]),
        key_order=CUSTOMER_KEY_ORDER,
        natural_key=col("customer_id"),
        link=CUSTOMER_JOIN_KEY,
    )


def build_product_dimension(
    read_silver: Callable[[str], DataFrame],
) -> DerivedDimension:
    """Build the product dimension from the tables that ``read_silver`` returns by name."""
    return DerivedDimension(
        lambda: build_product_attributes(
            read_silver("crm_prd_info"), read_silver("erp_px_cat_g1v2")
        ),
        columns=list(GOLD["dim_products"]),
        key_order=PRODUCT_KEY_ORDER,
        natural_key=match_key("product_number"),
        link=PRODUCT_JOIN_KEY,
    )


def build_order_lines(sales: DataFrame) -> DataFrame:
    """Map cleaned order lines to gold column names and add join keys for the derived dimensions."""
    return sales.select(
        *(col(source).alias(target) for source, target in SALES_COLUMNS.items()),
        col("sls_cust_id").alias(CUSTOMER_JOIN_KEY),
        match_key("sls_prd_key").alias(PRODUCT_JOIN_KEY),
    )


def build_deduplicated_star(read_silver: Callable[[str], DataFrame]) -> StarSchema:
    """Build the star schema with dimensions deduplicated by natural key to prevent join fan-out.

    Rows are kept whole, not merged. Each customer keeps the row with the most known values, with
    ties going to the last row in surrogate key order. Each product keeps its last row.
    """
    customers = build_customer_dimension(read_silver)
    products = build_product_dimension(read_silver)
    values = (nullif(name, lit(UNKNOWN)) for name in ("country", "gender"))
    completeness = sum(isnotnull(value).cast("int") for value in (*values, "birthdate"))

    def deduplicate(dimension: DerivedDimension, score: Column) -> DerivedDimension:
        def build() -> DataFrame:
            scored = dimension.build().withColumns(
                {_JOIN_KEY: dimension.natural_key, "_merit": score}
            )
            deduplicated = last_per_group(
                scored, [_JOIN_KEY], ["_merit", *dimension.key_order]
            )
            return deduplicated.drop(_JOIN_KEY, "_merit")

        return replace(dimension, build=build)

    order_lines = build_order_lines(read_silver("crm_sales_details"))
    return StarSchema(
        order_lines, deduplicate(customers, completeness), deduplicate(products, lit(0))
    )


def build_surrogate_key_lookups(
    customers: DataFrame, products: DataFrame
) -> list[Lookup]:
    """Build lookups from the join keys of :func:`build_order_lines` to dimension surrogate keys.

    Order lines always match the current product version, regardless of order date.
    """
    product_keys = products.select(
        match_key("product_number").alias(PRODUCT_JOIN_KEY), "product_key"
    )
    customer_keys = customers.select(
        col("customer_id").alias(CUSTOMER_JOIN_KEY), "customer_key"
    )
    return [
        Lookup(product_keys, PRODUCT_JOIN_KEY),
        Lookup(customer_keys, CUSTOMER_JOIN_KEY),
    ]
