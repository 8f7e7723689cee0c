"""Build one master record per person by merging the records of all their customer ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, max_by, struct, when

from tallyhouse.functions.labels import customer_segment
from tallyhouse.functions.text import UNKNOWN
from tallyhouse.operators.joins import Lookup, join_lookups
from tallyhouse.plans.gold import CUSTOMER_KEY_ORDER
from tallyhouse.plans.reports import lifespan

_MERGED_COLUMNS = (
    "customer_number",
    "first_name",
    "last_name",
    "country",
    "marital_status",
    "gender",
    "birthdate",
)


def build_master_records(
    accounts: DataFrame, customers: DataFrame, sales: DataFrame
) -> DataFrame:
    """Return each person's latest known attributes, with orders, spend and segment across all ids.

    ``accounts`` maps each ``customer_id`` to its ``person_id`` and ``account_count``. ``customers``
    has the customer dimension's schema; duplicate rows in it do not fan out order lines.
    """
    person_lookup = Lookup.unique(accounts, "customer_id")
    master_records = (
        join_lookups(customers, person_lookup)
        .groupBy("person_id", "account_count")
        .agg(
            *map(_latest_known_value, _MERGED_COLUMNS),
            F.min("create_date").alias("create_date"),
        )
    )
    order_lines = sales.selectExpr(
        "sls_cust_id AS customer_id", "sls_ord_num", "sls_order_dt", "sls_sales"
    )
    total_sales = F.sum("sls_sales")
    sales_metrics = (
        join_lookups(order_lines, person_lookup)
        .dropna(subset=["person_id"])
        .groupBy("person_id")
        .agg(
            count_distinct("sls_ord_num").alias("total_orders"),
            total_sales.alias("total_sales"),
            customer_segment(lifespan("sls_order_dt"), total_sales).alias(
                "customer_segment"
            ),
        )
    )
    return master_records.join(sales_metrics, "person_id", "left").fillna(
        0, ["total_orders"]
    )


def _latest_known_value(name: str) -> Column:
    is_known = ~col(name).cast("string").isin("", UNKNOWN)
    recency = struct("create_date", *CUSTOMER_KEY_ORDER)
    return max_by(name, when(is_known, recency)).alias(name)
