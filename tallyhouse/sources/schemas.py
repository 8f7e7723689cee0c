"""Explicit schemas for every table. Schemas are never inferred from files.

A schema maps each column name to its Spark SQL type, in column order. All columns are nullable.
"""

from __future__ import annotations

from collections.abc import Mapping

Schema = Mapping[str, str]

# Maximum length, in characters, of a string field from a source system.
MAX_TEXT_LENGTH = 50

# The six source tables, in load order. Column order matches the CSV extracts.
BRONZE: dict[str, Schema] = {
    "crm_cust_info": {
        "cst_id": "bigint",
        "cst_key": "string",
        "cst_firstname": "string",
        "cst_lastname": "string",
        "cst_marital_status": "string",
        "cst_gndr": "string",
        "cst_create_date": "date",
    },
    "crm_prd_info": {
        "prd_id": "bigint",
        "prd_key": "string",
        "prd_nm": "string",
        "prd_cost": "int",
        "prd_line": "string",
        "prd_start_dt": "timestamp_ntz",
        "prd_end_dt": "timestamp_ntz",
    },
    "crm_sales_details": {
        "sls_ord_num": "string",
        "sls_prd_key": "string",
        "sls_cust_id": "bigint",
        "sls_order_dt": "int",
        "sls_ship_dt": "int",
        "sls_due_dt": "int",
        "sls_sales": "int",
        "sls_quantity": "int",
        "sls_price": "int",
    },
    "erp_cust_az12": {"cid": "string", "bdate": "date", "gen": "string"},
    "erp_loc_a101": {"cid": "string", "cntry": "string"},
    "erp_px_cat_g1v2": {
        "id": "string",
        "cat": "string",
        "subcat": "string",
        "maintenance": "string",
    },
}

# A CSV line that failed validation against its bronze schema. The header is line 1 of its file.
REJECTED_LINE: Schema = {
    "file_path": "string",
    "line_no": "bigint",
    "line_text": "string",
    "reason": "string",
}

LOAD_TIMESTAMP_COLUMN = "dwh_create_date"

# The source tables after cleaning, before the load timestamp is added.
CLEANED: dict[str, Schema] = {
    **BRONZE,
    "crm_prd_info": {
        "prd_id": "bigint",
        "cat_id": "string",
        "prd_key": "string",
        "prd_nm": "string",
        "prd_cost": "int",
        "prd_line": "string",
        "prd_start_dt": "date",
        "prd_end_dt": "date",
    },
    "crm_sales_details": {
        **BRONZE["crm_sales_details"],
        "sls_order_dt": "date",
        "sls_ship_dt": "date",
        "sls_due_dt": "date",
        "sls_sales": "bigint",
        "sls_price": "bigint",
    },
}

SILVER: dict[str, Schema] = {
    table: {**schema, LOAD_TIMESTAMP_COLUMN: "timestamp_ntz"}
    for table, schema in CLEANED.items()
}

GOLD: dict[str, Schema] = {
    "dim_customers": {
        "customer_key": "bigint",
        "customer_id": "bigint",
        "customer_number": "string",
        "first_name": "string",
        "last_name": "string",
        "country": "string",
        "marital_status": "string",
        "gender": "string",
        "birthdate": "date",
        "create_date": "date",
    },
    "dim_products": {
        "product_key": "bigint",
        "product_id": "bigint",
        "product_number": "string",
        "product_name": "string",
        "category_id": "string",
        "product_categories": "string",
        "subcategories": "string",
        "maintenance": "string",
        "cost": "int",
        "product_line": "string",
        "start_date": "date",
    },
    "fact_sales": {
        "order_number": "string",
        "product_key": "bigint",
        "customer_key": "bigint",
        "order_date": "date",
        "shipping_date": "date",
        "due_date": "date",
        "sales_amount": "bigint",
        "quantity": "int",
        "price": "bigint",
    },
    "report_customers": {
        "customer_key": "bigint",
        "customer_number": "string",
        "customer_name": "string",
        "age": "int",
        "age_group": "string",
        "customer_segment": "string",
        "recency": "int",
        "total_orders": "bigint",
        "total_sales": "bigint",
        "avg_order_value": "bigint",
        "avg_monthly_spend": "bigint",
        "quantity_sold": "bigint",
        "total_products": "bigint",
        "last_order_date": "date",
        "lifespan": "int",
    },
    "report_products": {
        "product_key": "bigint",
        "product_name": "string",
        "product_categories": "string",
        "subcategories": "string",
        "cost": "int",
        "total_order": "bigint",
        "last_order_date": "date",
        "recency_in_months": "int",
        "product_segment": "string",
        "total_sales": "bigint",
        "total_quantity": "bigint",
        "total_customers": "bigint",
        "lifespan": "int",
        "avg_selling_price": "double",
        "avg_order_revenue": "bigint",
        "avg_monthly_revenue": "bigint",
    },
}

# Master data: the customer-to-person ID mapping and one golden record per person.
MASTER: dict[str, Schema] = {
    "accounts": {
        "customer_id": "bigint",
        "person_id": "bigint",
        "account_count": "bigint",
    },
    "customers": {
        "person_id": "bigint",
        "account_count": "bigint",
        **dict(list(GOLD["dim_customers"].items())[2:]),
        "total_orders": "bigint",
        "total_sales": "bigint",
        "customer_segment": "string",
    },
}

# SCD Type 2 customer history, with sales totals for each version's validity period.
CUSTOMER_HISTORY: Schema = {
    "cst_id": "bigint",
    "version_no": "int",
    **dict(list(CLEANED["crm_cust_info"].items())[1:-1]),
    "valid_from": "date",
    "valid_to": "date",
    "line_count": "bigint",
    "total_sales": "bigint",
}

DELIVERY_NO = "delivery_no"

# The Parquet tables in a data folder: a full extract, incremental deliveries, and raw CSV lines.
INPUTS: dict[str, Schema] = {
    **BRONZE,
    "crm_cust_delta": {**BRONZE["crm_cust_info"], DELIVERY_NO: "int"},
    "crm_prd_delta": {**BRONZE["crm_prd_info"], DELIVERY_NO: "int"},
    "crm_sales_delta": {**BRONZE["crm_sales_details"], DELIVERY_NO: "int"},
    "extract_lines": {
        "line_id": "bigint",
        "feed": "string",
        "file_path": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
}

# Warehouse tables by layer. Quarantine has one table per extract, plus one for raw CSV lines.
LAYERS: dict[str, dict[str, Schema]] = {
    "bronze": BRONZE,
    "quarantine": {
        **dict.fromkeys(BRONZE, REJECTED_LINE),
        "extract_lines": {**INPUTS["extract_lines"], "reason": "string"},
    },
    "silver": SILVER,
    "gold": GOLD,
    "deduplicated": {
        name: GOLD[name] for name in ("dim_customers", "dim_products", "fact_sales")
    },
    "master": MASTER,
    "history": {"customers": CUSTOMER_HISTORY},
}

# Dimension columns denormalized into a table's files to avoid joins at read time.
DENORMALIZED_COLUMNS: dict[tuple[str, str], Schema] = {
    ("deduplicated", "fact_sales"): {
        name: GOLD[dimension][name]
        for dimension, names in (
            ("dim_customers", "customer_id country gender birthdate"),
            (
                "dim_products",
                "product_id product_number product_categories subcategories",
            ),
        )
        for name in names.split()
    }
}


def get_denormalized_schema(layer: str, table: str) -> Schema:
    """Return a table's schema with any denormalized dimension columns appended."""
    return {**LAYERS[layer][table], **DENORMALIZED_COLUMNS.get((layer, table), {})}


def to_ddl(schema: Schema) -> str:
    """Format a schema as a DDL string for DataFrame readers and ``CREATE TABLE``."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def quote_sql_literal(text: str) -> str:
    """Quote a string as a SQL literal, for statements that do not support parameters."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
