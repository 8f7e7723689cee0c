"""Time series analyses of sales.

Window functions run only on rows already aggregated by day, month or year, so window size is
bounded by the date range rather than the number of order lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    date_add,
    date_sub,
    datediff,
    explode,
    inline,
    lead,
    least,
    lit,
    month,
    monthname,
    sequence,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.analytics.measures import average_price, price_sums
from tallyhouse.functions.arithmetic import widen_integer, int_avg, int_div
from tallyhouse.functions.labels import sign_label
from tallyhouse.plans.star import StarSchema
from tallyhouse.sources.scratch import materialize

_EVENT_SCHEMA = "struct<day: date, sold: boolean, amount: bigint, joined: int>"


def sales_by_month(star: StarSchema) -> DataFrame:
    """Return sales, distinct customers and units for each month with sales, ordered by month."""
    return (
        star.dated()
        .sums_and_customers(
            ["order_month"], total_sales="sales_amount", total_quantity="quantity"
        )
        .withColumnsRenamed(
            {"order_month": "order_date", "customers": "total_customers"}
        )
        .select(
            "order_date",
            F.year("order_date").alias("order_year"),
            month("order_date").alias("order_month"),
            concat_ws("-", F.year("order_date"), monthname("order_date")).alias(
                "month_label"
            ),
            "total_sales",
            "total_customers",
            "total_quantity",
        )
        .orderBy("order_date")
    )


def cumulative_sales(star: StarSchema) -> DataFrame:
    """Return monthly sales with a running total, and average price with a running average."""
    cumulative_window = Window.orderBy("order_date")
    return (
        star.dated()
        .sums_and_customers(["order_month"], total_sales="sales_amount", **price_sums())
        .select("order_month", "total_sales", average_price())
        .toDF("order_date", "total_sales", "average_price")
        .withColumn("running_total_sales", F.sum("total_sales").over(cumulative_window))
        .withColumn(
            "moving_average_price", int_avg("average_price", over=cumulative_window)
        )
    )


def yearly_performance(star: StarSchema, attribute: str) -> DataFrame:
    """Compare each attribute value's yearly sales to its prior year with sales and its average."""
    sales = col("current_sales")
    attribute_window = Window.partitionBy(attribute)
    yoy_label = sign_label(
        col("diff_previous_year"), "Increase", "Decrease", "No change"
    )
    avg_label = sign_label(col("diff_avg"), "Above Average", "Below Average", "Average")
    return (
        star.dated()
        .totals(["order_year", attribute], current_sales="sales_amount")
        .withColumn(
            "previous_year", F.lag(sales).over(attribute_window.orderBy("order_year"))
        )
        .withColumn("diff_previous_year", sales - col("previous_year"))
        .withColumn("previous_year_change", yoy_label)
        .withColumn("avg_sales", int_avg(sales, over=attribute_window))
        .withColumn("diff_avg", sales - col("avg_sales"))
        .withColumn("avg_change", avg_label)
        .orderBy(attribute, "order_year")
    )


def revenue_bridge(star: StarSchema, attribute: str) -> DataFrame:
    """Decompose the year-over-year change in sales for each value of a product attribute.

    Products that sold in only one of two consecutive years are new or lost. For the others, the
    volume effect is the change in units at the prior year's price, and the price effect is the
    remainder.
    """
    year = col("order_year")
    valid_sales = star.dated().where(
        col("sales_amount").isNotNull() & (col("quantity") > 0)
    )
    yearly_df = valid_sales.totals(
        [attribute, "product_key", "order_year"], sales="sales_amount", units="quantity"
    )
    current, prior = (
        F.max(when(col("age") == lag, struct("sales", "units"))) for lag in (0, 1)
    )
    # Emit each product-year twice: as the current year and as the following year's baseline.
    year_pairs_df = (
        yearly_df.dropna(subset=["product_key"])
        .withColumn("age", explode(lit([0, 1])))
        .groupBy(attribute, "product_key", (year + col("age")).alias("order_year"))
        .agg(current.alias("now"), prior.alias("before"))
    )
    sales = col("now.sales")
    prior_sales = col("before.sales")
    sales_at_prior_price = int_div(
        widen_integer(col("now.units")) * widen_integer(prior_sales),
        col("before.units"),
    )
    components = {
        "previous_sales": prior_sales,
        "new_sales": when(prior_sales.isNull(), sales),
        "lost_sales": when(sales.isNull(), prior_sales),
        "volume_effect": sales_at_prior_price - prior_sales,
        "price_effect": sales - sales_at_prior_price,
        "current_sales": sales,
    }
    agg_exprs = (
        zeroifnull(F.sum(expr)).alias(name) for name, expr in components.items()
    )
    bridge_df = materialize(year_pairs_df.groupBy(attribute, year).agg(*agg_exprs))
    min_year, max_year = (
        bridge_df.agg(agg_fn(year)).scalar() for agg_fn in (F.min, F.max)
    )
    return bridge_df.where((year > min_year) & (year < max_year))


def rolling_daily_sales(
    sales_df: DataFrame, sales_days: int = 7, active_days: int = 30
) -> DataFrame:
    """Return a gap-free daily series of rolling sales and active customers from cleaned lines.

    Distinct customers are counted exactly without copying an order line into every window. Each
    purchase opens an activity interval that ends after ``active_days`` or at the customer's next
    purchase, whichever is first. Emitting +1 at the start and -1 at the end of each interval makes
    the active customer count a running sum.
    """
    date_window = Window.orderBy("order_date")
    trailing_window = date_window.rowsBetween(1 - sales_days, Window.currentRow)
    return _fill_date_gaps(_aggregate_daily_events(sales_df, active_days)).select(
        "order_date",
        col("amount").alias("total_sales"),
        F.sum("amount").over(trailing_window).alias(f"sales_{sales_days}d"),
        F.sum("joined").over(date_window).alias(f"customers_{active_days}d"),
    )


def _aggregate_daily_events(sales_df: DataFrame, active_days: int) -> DataFrame:
    """Return each day's ``sold`` flag, ``amount`` and net active customer change (``joined``)."""
    next_purchase = lead("day").over(Window.partitionBy("sls_cust_id").orderBy("day"))
    intervals_df = (
        sales_df.groupBy(col("sls_order_dt").alias("day"), "sls_cust_id")
        .agg(F.sum("sls_sales").alias("amount"))
        .dropna(subset=["day"])
        .withColumn("until", least(next_purchase, date_add("day", active_days)))
    )
    customer_delta = col("sls_cust_id").isNotNull().cast("int")
    start_event = struct("day", lit(True), "amount", customer_delta).cast(_EVENT_SCHEMA)
    end_event = struct("until", lit(False), lit(0), -customer_delta).cast(_EVENT_SCHEMA)
    return (
        intervals_df.select(inline(array(start_event, end_event)))
        .groupBy("day")
        .agg(
            F.max("sold").alias("sold"),
            F.sum("amount").alias("amount"),
            F.sum("joined").alias("joined"),
        )
    )


def _fill_date_gaps(events_df: DataFrame) -> DataFrame:
    """Expand daily events to one row per date up to the last sale, filling gaps with zeros."""
    day = col("day")
    last_sale_date = F.max(when(col("sold"), day)).over(Window.partitionBy())
    gap_end = least(date_sub(lead(day).over(Window.orderBy(day)), 1), last_sale_date)
    metrics = (
        zeroifnull(when(col("order_date") == day, col(name))).alias(name)
        for name in ("amount", "joined")
    )
    return (
        events_df.withColumn("until", gap_end)
        .where(day <= col("until"))
        .withColumn("offset", explode(sequence(lit(0), datediff("until", day))))
        .withColumn("order_date", date_add(day, "offset"))
        .select("order_date", *metrics)
    )
