"""Gold layer reports at customer and product grain.

Both aggregate the fact table by surrogate key before joining dimension attributes, which keeps name
columns out of large shuffles. Order lines without a key are grouped into one row with a null key.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide

from tallyhouse.functions.arithmetic import int_div_or_zero, stable_round
from tallyhouse.functions.dates import timestamp_ntz_literal, month_diff, year_diff
from tallyhouse.functions.labels import (
    AGE_BANDS,
    PERFORMANCE_BANDS,
    Bands,
    customer_segment,
)
from tallyhouse.functions.text import full_name
from tallyhouse.plans.star import StarSchema
from tallyhouse.sources.schemas import GOLD

_MEASURE_COLUMNS = "sales_amount", "quantity", "order_date"
_AGGREGATE_SPECS = {
    "total_sales": (F.sum, "sales_amount"),
    "total_quantity": (F.sum, "quantity"),
    "first_order_date": (F.min, "order_date"),
    "last_order_date": (F.max, "order_date"),
}


def lifespan(order_date: str = "order_date") -> Column:
    """Return an aggregate counting month boundaries between a group's first and last order."""
    return month_diff(F.min(order_date), F.max(order_date))


def recency(as_of: datetime, order_date: str = "order_date") -> Column:
    """Return an aggregate counting month boundaries between a group's last order and ``as_of``."""
    return month_diff(F.max(order_date), timestamp_ntz_literal(as_of))


def report_customers(
    star: StarSchema, as_of: datetime, age_bands: Bands = AGE_BANDS
) -> DataFrame:
    """Compute age group, segment, recency, orders, spend and lifespan per customer.

    Sales without an order date are excluded.
    """
    distinct_counts = {"total_orders": "order_number", "total_products": "product_key"}
    totals = star.dated().activity(
        "customer_key", _AGGREGATE_SPECS, distinct_counts, _MEASURE_COLUMNS
    )
    activity = _with_lifespan_and_recency(totals, as_of)
    customers = star.customers.select(
        "customer_key", "customer_number", "first_name", "last_name", "birthdate"
    )
    age = year_diff(col("birthdate"), timestamp_ntz_literal(as_of))
    total_sales = col("total_sales")
    lifespan_months = col("lifespan")
    derived_columns = {
        "customer_name": full_name(col("first_name"), col("last_name")),
        "age": age,
        "age_group": age_bands.label(age),
        "customer_segment": customer_segment(lifespan_months, total_sales),
        "avg_order_value": int_div_or_zero(total_sales, col("total_orders")),
        "avg_monthly_spend": int_div_or_zero(total_sales, lifespan_months),
        "quantity_sold": col("total_quantity"),
    }
    enriched = activity.join(customers, "customer_key", "left")
    return enriched.withColumns(derived_columns).select(*GOLD["report_customers"])


def report_products(
    star: StarSchema, as_of: datetime, segments: Bands = PERFORMANCE_BANDS
) -> DataFrame:
    """Compute segment, recency, orders, customers, revenue and price per product.

    Sales without an order date are included.
    """
    unit_price = try_divide("sales_amount", "quantity")
    price_specs = {
        "prices": (F.sum, unit_price),
        "priced": (F.sum, unit_price.isNotNull().cast("int")),
    }
    distinct_counts = {"total_order": "order_number", "total_customers": "customer_key"}
    totals = star.activity(
        "product_key", _AGGREGATE_SPECS | price_specs, distinct_counts, _MEASURE_COLUMNS
    )
    activity = _with_lifespan_and_recency(totals, as_of)
    products = star.products.select(
        "product_key", "product_name", "product_categories", "subcategories", "cost"
    )
    total_sales = col("total_sales")
    derived_columns = {
        "product_segment": segments.label(total_sales),
        "avg_selling_price": stable_round(try_divide("prices", "priced"), 1),
        "avg_order_revenue": int_div_or_zero(total_sales, col("total_order")),
        "avg_monthly_revenue": int_div_or_zero(total_sales, col("lifespan")),
    }
    enriched = activity.join(products, "product_key", "left")
    return enriched.withColumns(derived_columns).select(*GOLD["report_products"])


def _with_lifespan_and_recency(activity: DataFrame, as_of: datetime) -> DataFrame:
    first_order = col("first_order_date")
    last_order = col("last_order_date")
    recency_months = month_diff(last_order, timestamp_ntz_literal(as_of))
    return activity.withColumns(
        {
            "lifespan": month_diff(first_order, last_order),
            "recency": recency_months,
            "recency_in_months": recency_months,
        }
    )
