"""Model entry points, each taking a Spark session and a warehouse or data folder.

By default, training stops at a past cutoff date so predictions can be compared with later actuals.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics.segments import customer_rfm
from tallyhouse.learning import (
    categories,
    clusters,
    forecasts,
    recommendations,
    repeat_purchases,
)
from tallyhouse.plans.layers import open_layers, open_sales, open_star

DEFAULT_CUTOFF = date(2025, 7, 1)
DEFAULT_FORECAST_YEAR = 2025


def customer_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster customers into five segments by recency, order count and spend."""
    layers = open_layers(spark, folder)
    return clusters.cluster_customers(customer_rfm(layers.star, layers.as_of))


def repeat_purchase_scores(
    spark: SparkSession, folder: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return each customer's probability of reordering within six months and the actual outcome."""
    return repeat_purchases.repeat_purchase_scores(open_sales(spark, folder), cutoff)


def category_sales_forecast(
    spark: SparkSession, folder: str, year: int = DEFAULT_FORECAST_YEAR
) -> DataFrame:
    """Forecast a year of monthly sales per category from earlier years, alongside actual sales."""
    return forecasts.forecast_monthly_sales(
        open_star(spark, folder), "product_categories", year
    )


def product_recommendations(
    spark: SparkSession, folder: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Recommend ten products to each customer that they have not bought yet."""
    return recommendations.recommend_products(open_sales(spark, folder), cutoff)


def infer_product_category(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a category for every product from its name, product line and cost."""
    return categories.infer_categories(open_layers(spark, folder).gold("dim_products"))
