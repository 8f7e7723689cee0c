"""Twelve-month sales forecasts from trend and seasonality. All series are fitted in one query plan.

Every estimate is a median and therefore robust to outliers such as a one-off bulk order, so neither
sales nor growth need to be capped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    make_date,
    map_from_entries,
    median,
    month,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from tallyhouse.plans.star import StarSchema


def forecast_monthly_sales(star: StarSchema, attribute: str, year: int) -> DataFrame:
    """Forecast each month of ``year`` for every ``attribute`` value with sales in earlier years.

    Growth is the median year-over-year ratio of monthly sales. Each historical month is projected
    to ``year`` at that rate, and the median projection is the baseline for that calendar month.
    The baseline is scaled by the previous year's median ratio of projection to baseline. Sales in
    ``year`` itself only populate ``actual_sales``, for evaluating the forecast.
    """
    series_window = Window.partitionBy(attribute)
    month_window = Window.partitionBy(attribute, "month")
    order_year = col("order_year")
    sales = col("sales")
    training_sales = col("known")
    prior_year_sales = F.sum(training_sales).over(
        month_window.orderBy(order_year).rangeBetween(-1, -1)
    )
    growth = coalesce(median("ratio").over(series_window), lit(1.0))
    recent_ratio = when(order_year == year - 1, try_divide("carried", "usual"))

    def sum_sales_for_year(sales_year: int) -> Column:
        return zeroifnull(F.sum(when(order_year == sales_year, sales)))

    return (
        _build_monthly_series(star, attribute, year)
        .withColumn(
            "ratio",
            when(training_sales > 0, try_divide(training_sales, prior_year_sales)),
        )
        .withColumn("carried", training_sales * F.pow(growth, year - order_year))
        .withColumn("usual", median("carried").over(month_window))
        .withColumn("forecast", col("usual") * median(recent_ratio).over(series_window))
        .groupBy(attribute, make_date(lit(year), "month", lit(1)).alias("order_month"))
        .agg(
            sum_sales_for_year(year).alias("actual_sales"),
            sum_sales_for_year(year - 1).alias("last_year_sales"),
            zeroifnull(F.max("forecast")).alias("forecast_sales"),
        )
    )


def _build_monthly_series(star: StarSchema, attribute: str, year: int) -> DataFrame:
    """Return twelve ``sales`` rows per year with sales, for each series starting before ``year``.

    ``known`` holds the training data: zero-filled monthly sales, starting at the first sale in the
    run of consecutive years leading up to ``year``. This excludes sales with mistyped years.
    """
    series_window = Window.partitionBy(attribute)
    order_year = col("order_year")
    past_year = when(order_year < year, order_year)
    is_consecutive = (
        count(past_year).over(series_window.orderBy(order_year.desc()))
        == year - past_year
    )
    period = order_year * 12 + col("month")
    start_period = F.min(when(col("unbroken") & (col("sales") > 0), period)).over(
        series_window
    )
    return (
        star.dated()
        .derive(month=month("order_date"))
        .totals([attribute, "order_year", "month"], sales="sales_amount")
        .dropna(subset=[attribute])
        .groupBy(attribute, order_year)
        .agg(map_from_entries(collect_list(struct("month", "sales"))).alias("by_month"))
        .withColumns(
            {
                "unbroken": is_consecutive,
                "first_year": F.min(order_year).over(series_window),
            }
        )
        .where(col("first_year") < year)
        .withColumn("month", explode(sequence(lit(1), lit(12))))
        .withColumn("sales", zeroifnull(try_element_at("by_month", "month")))
        .withColumn(
            "known",
            when(period.between(start_period, year * 12), greatest("sales", lit(0))),
        )
    )
