"""Customer history (SCD Type 2) with sales totals for each version.

Customer records and order lines are first reduced to one row per customer per day. This bounds each
window partition by the number of days, even for a hot key such as a walk-in customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    expr,
    lag,
    lead,
    row_number,
    struct,
)

from tallyhouse.operators.joins import as_of_join
from tallyhouse.operators.versions import last_per_group
from tallyhouse.plans.silver import CUSTOMER_PRECEDENCE, standardize_customers
from tallyhouse.sources.schemas import CUSTOMER_HISTORY, DELIVERY_NO

_ENTERED, *_STATE = CUSTOMER_PRECEDENCE


def build_customer_versions(raw: DataFrame) -> DataFrame:
    """Build customer versions and validity intervals from raw records with a ``delivery_no``.

    The latest delivered record per customer and day is kept. It starts a new version only if a
    tracked attribute changed.
    """
    daily_records = last_per_group(
        standardize_customers(raw.dropna(subset=["cst_id"])),
        ["cst_id", _ENTERED],
        [DELIVERY_NO, *_STATE],
    )
    attributes = struct(*_STATE)
    window = Window.partitionBy("cst_id").orderBy(_ENTERED)
    return (
        daily_records.withColumn(
            "unchanged", attributes.eqNullSafe(lag(attributes).over(window))
        )
        .where("NOT unchanged")
        .select(
            "cst_id",
            row_number().over(window).alias("version_no"),
            *_STATE,
            col(_ENTERED).alias("valid_from"),
            date_sub(lead(_ENTERED).over(window), 1).alias("valid_to"),
        )
    )


def with_sales_totals(versions: DataFrame, sales: DataFrame) -> DataFrame:
    """Add the order line count and total sales for each customer version.

    Undated lines are excluded. Lines that predate the first version are attributed to it.
    """
    daily_sales = (
        sales.groupBy(
            col("sls_cust_id").alias("cst_id"), col("sls_order_dt").alias("day")
        )
        .agg(count("*").alias("line_count"), F.sum("sls_sales").alias("total_sales"))
        .dropna(subset=["cst_id", "day"])
    )
    effective_from = expr("if(version_no = 1, DATE '0001-01-01', valid_from) AS day")
    version_starts = versions.select("cst_id", effective_from, "version_no")
    metric_columns = ["line_count", "total_sales"]
    version_totals = (
        as_of_join(daily_sales, version_starts, "cst_id", "day")
        .groupBy("cst_id", "version_no")
        .agg(*(F.sum(name).alias(name) for name in metric_columns))
    )
    joined = versions.join(version_totals, ["cst_id", "version_no"], "left")
    return joined.fillna(0, metric_columns).select(*CUSTOMER_HISTORY)
