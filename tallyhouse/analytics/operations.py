"""Operational metrics: order margins and shipping times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, trunc, when

from tallyhouse.functions.text import match_key
from tallyhouse.operators.joins import as_of_join
from tallyhouse.operators.versions import latest_per_key
from tallyhouse.plans.star import StarSchema


def margin_at_order_date(sales: DataFrame, product_versions: DataFrame) -> DataFrame:
    """Compute monthly margin per product line, using the cost in effect on each order date.

    ``product_versions`` is the cleaned product history. A version ends only when a later one
    starts, so the as-of join picks the latest that started by the order date and was valid for at
    least a day. Unmatched order lines are reported with a null product line and cost.
    """
    daily_sales = (
        sales.dropna(subset=["sls_order_dt", "sls_sales", "sls_quantity"])
        .groupBy(
            match_key("sls_prd_key").alias("product"), col("sls_order_dt").alias("day")
        )
        .agg(
            count("*").alias("lines"),
            F.sum("sls_sales").alias("sales"),
            F.sum("sls_quantity").alias("units"),
        )
    )
    start = col("prd_start_dt")
    end = col("prd_end_dt")
    valid_versions = product_versions.where(end.isNull() | (end >= start)).select(
        match_key("prd_key").alias("product"),
        start.alias("day"),
        "prd_cost",
        "prd_line",
    )
    costs = latest_per_key(valid_versions, ["product", "day"], ["prd_cost", "prd_line"])
    return (
        as_of_join(daily_sales, costs, "product", "day")
        .groupBy(
            trunc("day", "MM").alias("order_month"),
            col("prd_line").alias("product_line"),
        )
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum("sales").alias("total_sales"),
            F.sum(col("units") * col("prd_cost")).alias("total_cost"),
        )
        .withColumn("margin", col("total_sales") - col("total_cost"))
    )


def shipping_performance(star: StarSchema) -> DataFrame:
    """Summarize days to ship and count order lines shipped past due, per country and year.

    The median and 90th percentile are exact. They are computed from a histogram of days to ship,
    which avoids sorting a group's order lines or holding them in memory.
    """
    group_cols = ("country", "order_year")
    shipments = star.with_periods().derive(
        days=datediff("shipping_date", "order_date"),
        overdue=col("shipping_date") > col("due_date"),
    )
    histogram = (
        shipments.where(col("days") >= 0)
        .sales(*group_cols, "days", "overdue")
        .groupBy(*group_cols, "days")
        .agg(count("*").alias("lines"), count_if("overdue").alias("overdue"))
    )
    group_window = Window.partitionBy(*group_cols)

    def percentile(percent: int) -> Column:
        return F.min(when(col("so_far") * 100 >= col("all") * percent, col("days")))

    return (
        histogram.withColumn(
            "so_far", F.sum("lines").over(group_window.orderBy("days"))
        )
        .withColumn("all", F.sum("lines").over(group_window))
        .groupBy(*group_cols)
        .agg(
            F.sum("lines").alias("line_count"),
            (F.sum(col("lines") * col("days")) / F.sum("lines")).alias("avg_days"),
            percentile(50).alias("median_days"),
            percentile(90).alias("p90_days"),
            F.sum("overdue").alias("shipped_after_due"),
        )
    )
