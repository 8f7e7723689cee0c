"""Customer and product segmentation, cohort retention and segment migration."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    lag,
    lead,
    trunc,
    when,
    zeroifnull,
)

from tallyhouse.functions.dates import month_diff
from tallyhouse.functions.labels import COST_BANDS, Bands, customer_segment
from tallyhouse.operators.grouping import merge_partial_aggregates
from tallyhouse.operators.ordering import add_quantile_scores
from tallyhouse.plans.reports import recency
from tallyhouse.plans.star import Dimension, StarSchema

RFM_SCORES = 5


def product_cost_bands(products: Dimension, bands: Bands = COST_BANDS) -> DataFrame:
    """Count current products per cost range, sorted by count descending."""
    return (
        products.select("cost")
        .groupBy(bands.label(col("cost")).alias("cost_range"))
        .agg(count("*").alias("total_product"))
        .orderBy(desc("total_product"), "cost_range")
    )


def customer_segments(star: StarSchema) -> DataFrame:
    """Count VIP, regular and new customers. Spend includes sales with a null order date."""
    aggregations = {
        "first": (F.min, "order_date"),
        "last": (F.max, "order_date"),
        "spend": (F.sum, "sales_amount"),
    }
    # Order lines with no matching customer form one group, regardless of their customer ids.
    group_key = when(col("keys") > 0, col(star.customers.link))
    segment = customer_segment(month_diff(col("first"), col("last")), col("spend"))
    return (
        star.per_customer([], aggregations)
        .groupBy(group_key, "keys")
        .agg(*merge_partial_aggregates(aggregations))
        .groupBy(segment.alias("customer_segment"))
        .agg(F.sum("keys").alias("total_customers"))
    )


def customer_rfm(star: StarSchema, as_of: datetime) -> DataFrame:
    """Return recency in months, orders and spend per known customer, as in the customer report."""
    return (
        star.dated()
        .sales("customer_key", "order_number", "order_date", "sales_amount")
        .dropna(subset=["customer_key"])
        .groupBy("customer_key")
        .agg(
            recency(as_of).alias("recency"),
            count_distinct("order_number").alias("total_orders"),
            zeroifnull(F.sum("sales_amount")).alias("total_sales"),
        )
    )


def customer_rfm_scores(star: StarSchema, as_of: datetime) -> DataFrame:
    """Score recency, orders and spend from 1 to 5 by the fraction of customers who rank lower."""
    rfm_metrics = {
        "recency_score": -col("recency"),
        "frequency_score": col("total_orders"),
        "monetary_score": col("total_sales"),
    }
    return add_quantile_scores(customer_rfm(star, as_of), rfm_metrics, RFM_SCORES)


def _aggregate_by_customer_period(period: Column, sales: DataFrame) -> DataFrame:
    """Aggregate to one row per customer and period to keep per-customer window partitions small."""
    return (
        sales.dropna(subset=["sls_cust_id", "sls_order_dt"])
        .groupBy("sls_cust_id", period.alias("period"))
        .agg(
            F.sum("sls_sales").alias("spend"),
            F.min("sls_order_dt").alias("first_order"),
            F.max("sls_order_dt").alias("last_order"),
        )
    )


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Return monthly retention and sales for customer cohorts defined by first order month."""
    cohort_month = F.min("period").over(Window.partitionBy("sls_cust_id"))
    # Every customer is active in their first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        _aggregate_by_customer_period(trunc("sls_order_dt", "MM"), sales)
        .withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", "period")
        .agg(count("*").alias("active_customers"), F.sum("spend").alias("total_sales"))
        .withColumn("cohort_size", cohort_size)
        .select(
            "cohort_month",
            month_diff(col("cohort_month"), col("period")).alias("months_since"),
            "cohort_size",
            "active_customers",
            (col("active_customers") / col("cohort_size")).alias("retention"),
            "total_sales",
        )
    )


def segment_migration(sales: DataFrame) -> DataFrame:
    """Count customer transitions between segments from one year-end to the next.

    A segment can change only in a year with orders. Inactive years before a customer's next order
    are forward-filled after aggregation, once per group of customers with the same gap.
    """
    customer_window = Window.partitionBy("sls_cust_id").orderBy("period")
    segment = customer_segment(
        month_diff(F.min("first_order").over(customer_window), col("last_order")),
        F.sum(zeroifnull("spend")).over(customer_window),
    )
    transitions = (
        _aggregate_by_customer_period(F.year("sls_order_dt"), sales)
        .withColumns(
            {"to_segment": segment, "next_period": lead("period").over(customer_window)}
        )
        .withColumn("from_segment", lag("to_segment").over(customer_window))
        .groupBy("period", "next_period", "from_segment", "to_segment")
        .count()
    )
    # Only one row remains per year pair and segment pair, so an unpartitioned window is safe.
    year = col("order_year")
    period = col("period")
    from_segment = when(year == period, col("from_segment")).otherwise(
        col("to_segment")
    )
    return (
        transitions.withColumn("years", collect_set(period).over(Window.partitionBy()))
        .withColumn("order_year", explode("years"))
        .where(
            (year >= period)
            & (col("next_period").isNull() | (year < col("next_period")))
        )
        .groupBy(year, from_segment.alias("from_segment"), "to_segment")
        .agg(F.sum("count").alias("total_customers"))
    )
