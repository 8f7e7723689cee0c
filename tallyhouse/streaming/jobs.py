"""Streaming job definitions. Each takes a stream of raw rows and a target table folder.

Orders can arrive months late and must still be counted, so no job sets a watermark. Instead, state
is limited to one small row per day or customer, updated after partial aggregation of each batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, least, lit, struct

from tallyhouse.functions.labels import customer_segment
from tallyhouse.operators.joins import Lookup, fits_broadcast
from tallyhouse.plans import gold, silver
from tallyhouse.plans.reports import lifespan
from tallyhouse.sources.batches import BatchedTable
from tallyhouse.sources.buckets import read_bucketed, write_bucketed
from tallyhouse.sources.files import create_small_dataframe
from tallyhouse.sources.schemas import CLEANED, GOLD
from tallyhouse.sources.scratch import materialize, new_scratch_path
from tallyhouse.streaming.runner import StreamJob

RULE_COUNTS_SCHEMA = {
    "rule_name": "string",
    "violations": "bigint",
    "lines_seen": "bigint",
}


def _make_target_table(
    df: DataFrame, target: str, key: str | None = None
) -> BatchedTable:
    return BatchedTable(df.sparkSession, target, dict(df.dtypes), key)


def _prepare_static_join(lookup: Lookup) -> Callable[[DataFrame], DataFrame]:
    """Materialize a static lookup and return a join function that avoids reshuffling it."""
    lookup_df = materialize(lookup.table.dropna(subset=[lookup.on]))
    if fits_broadcast(lookup_df):
        return lambda batch: batch.join(lookup_df, lookup.on, "left")
    folder = new_scratch_path(lookup_df.sparkSession, "lookup")
    write_bucketed(lookup_df, folder, lookup.on)
    return read_bucketed(lookup_df.sparkSession, dict(lookup_df.dtypes), folder).look_up


def fact_sales_job(
    lines: DataFrame, target: str, customers: DataFrame, products: DataFrame
) -> StreamJob:
    """Build a job that appends cleaned order lines with surrogate keys from static dimensions."""
    table = BatchedTable(lines.sparkSession, target, GOLD["fact_sales"])
    add_product_key, add_customer_key = map(
        _prepare_static_join, gold.build_surrogate_key_lookups(customers, products)
    )
    cleaned = gold.build_order_lines(silver.clean_sales(lines))
    return StreamJob(
        cleaned, table, to_rows=lambda batch: add_customer_key(add_product_key(batch))
    )


def latest_customers_job(records: DataFrame, target: str) -> StreamJob:
    """Build a job that upserts each customer's latest cleaned record, in any arrival order."""
    latest = (
        silver.standardize_customers(records.dropna(subset=["cst_id"]))
        .groupBy("cst_id")
        .agg(
            F.max(struct(*silver.CUSTOMER_PRECEDENCE)).alias("latest"),
            count("*").alias("records_seen"),
        )
        .select("cst_id", "latest.*", "records_seen")
        .select(*CLEANED["crm_cust_info"], "records_seen")
    )
    return StreamJob(latest, _make_target_table(latest, target, "cst_id"), "update")


def daily_sales_job(lines: DataFrame, target: str) -> StreamJob:
    """Build a job that totals lines, sales and quantity by order date, including the null date."""
    daily_sales = (
        silver.clean_sales(lines)
        .groupBy(col("sls_order_dt").alias("order_date"))
        .agg(
            count("*").alias("line_count"),
            F.sum("sls_sales").alias("total_sales"),
            F.sum("sls_quantity").alias("total_quantity"),
        )
    )
    return StreamJob(
        daily_sales,
        _make_target_table(daily_sales, target),
        "complete",
        replace_all=True,
    )


def customer_segments_job(lines: DataFrame, target: str) -> StreamJob:
    """Build a job that upserts spend, order date range, lifespan and segment per customer."""
    customers = (
        silver.clean_sales(lines.dropna(subset=["sls_cust_id"]))
        .groupBy(col("sls_cust_id").alias("customer_id"))
        .agg(
            F.sum("sls_sales").alias("total_sales"),
            F.min("sls_order_dt").alias("first_order"),
            F.max("sls_order_dt").alias("last_order"),
            lifespan("sls_order_dt").alias("lifespan"),
        )
        .withColumn(
            "customer_segment", customer_segment(col("lifespan"), col("total_sales"))
        )
    )
    return StreamJob(
        customers, _make_target_table(customers, target, "customer_id"), "update"
    )


def _build_violation_conditions(known_customer: Column) -> dict[str, Column]:
    """Map each data quality rule to a condition that is true when a raw order line violates it."""
    cleaned = silver.build_sales_repair_exprs()
    order_date, ship_date, due_date = (
        cleaned[name] for name in silver.SALES_DATE_COLUMNS
    )
    return {
        "bad_date": order_date.isNull() | ship_date.isNull() | due_date.isNull(),
        "date_order": order_date > least(ship_date, due_date),
        "amount_repaired": ~cleaned["sls_sales"].eqNullSafe(col("sls_sales")),
        "price_repaired": ~cleaned["sls_price"].eqNullSafe(col("sls_price")),
        "unknown_customer": ~known_customer,
    }


def quality_monitor_job(
    lines: DataFrame, target: str, customers: DataFrame
) -> StreamJob:
    """Build a job that counts lines with bad dates, repairs, or an ID not in ``customers``."""
    customer_ids = customers.select(
        col("cst_id").alias("sls_cust_id"), lit(True).alias("_known")
    )
    flag_known_customers = _prepare_static_join(
        Lookup(customer_ids.distinct(), "sls_cust_id")
    )
    rules = _build_violation_conditions(known_customer=col("_known").isNotNull())
    table = BatchedTable(lines.sparkSession, target, RULE_COUNTS_SCHEMA)

    def compute_running_counts(batch: DataFrame) -> DataFrame:
        violation_counts = (count_if(rule).alias(name) for name, rule in rules.items())
        return (
            flag_known_customers(batch)
            .agg(count("*").alias("lines_seen"), *violation_counts)
            .unpivot("lines_seen", list(rules), "rule_name", "violations")
            .unionByName(table.read())
            .groupBy("rule_name")
            .agg(
                F.sum("violations").alias("violations"),
                F.sum("lines_seen").alias("lines_seen"),
            )
        )

    table.start(
        lambda: create_small_dataframe(
            table.spark, RULE_COUNTS_SCHEMA, [(name, 0, 0) for name in rules]
        )
    )
    return StreamJob(lines, table, to_rows=compute_running_counts, replace_all=True)
