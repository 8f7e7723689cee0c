"""Analytics query entry points. Each takes a Spark session and a warehouse or data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from tallyhouse.analytics import (
    baskets,
    cube,
    exploration,
    measures,
    operations,
    rankings,
    segments,
    sketches,
    trends,
)
from tallyhouse.plans.gold import with_demographics
from tallyhouse.plans.layers import open_layers, open_sales, open_star
from tallyhouse.sources.scratch import new_scratch_path


def distinct_countries(spark: SparkSession, folder: str) -> DataFrame:
    """List the distinct customer countries."""
    return exploration.distinct_values(open_layers(spark, folder).customers, "country")


def product_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """List the current catalogue by category, subcategory and product name."""
    levels = ("product_categories", "subcategories", "product_name")
    return exploration.distinct_values(open_layers(spark, folder).products, *levels)


def order_date_range(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first and last order dates and the number of months between them."""
    return exploration.order_date_range(open_sales(spark, folder), "sls_order_dt")


def customer_age_range(spark: SparkSession, folder: str) -> DataFrame:
    """Return the birth dates and ages of the oldest and youngest customers."""
    layers = open_layers(spark, folder)
    customers = with_demographics(
        layers.silver("crm_cust_info"), layers.silver("erp_cust_az12")
    )
    return exploration.customer_age_range(customers, layers.as_of)


def customers_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Count customers by country."""
    return exploration.customers_by(open_layers(spark, folder).customers, "country")


def customers_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Count customers by gender, after reconciling CRM and ERP values."""
    return exploration.customers_by(open_layers(spark, folder).customers, "gender")


def products_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and average cost of current products per category."""
    categories = exploration.products_by(
        open_layers(spark, folder).products, "product_categories"
    )
    return categories.orderBy(desc("product_categories"))


def avg_cost_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average product cost per category, highest first."""
    categories = exploration.products_by(
        open_layers(spark, folder).products, "product_categories"
    )
    return categories.drop("total_products").orderBy(desc("avg_product_cost"))


def total_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total sales amount."""
    return measures.fact_measures(open_star(spark, folder), "total_sales")


def total_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total number of units sold."""
    return measures.fact_measures(open_star(spark, folder), "total_quantity")


def average_price(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean order line price, not weighted by quantity."""
    return measures.fact_measures(open_star(spark, folder), "average_price")


def total_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct orders."""
    return measures.total_orders(open_star(spark, folder))


def ordering_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Count customers who have placed an order."""
    return measures.count_ordering_customers(open_star(spark, folder))


def total_products(spark: SparkSession, folder: str) -> DataFrame:
    """Count current products."""
    return measures.count_dimension_rows(
        open_layers(spark, folder).products, "total_products"
    )


def total_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Count all customers, including those without orders."""
    return measures.count_dimension_rows(
        open_layers(spark, folder).customers, "total_customers"
    )


def key_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the seven key business metrics, one per row."""
    return measures.key_metrics(open_star(spark, folder))


def lines_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Count order lines with a non-null quantity per product name; quantities are not summed."""
    has_quantity = col("quantity").isNotNull().cast("int")
    line_counts = open_star(spark, folder).totals(
        ["product_name"], quantity_sold=has_quantity
    )
    return line_counts.orderBy("product_name")


def sales_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue and units sold per customer country."""
    return measures.sales_and_units_by(open_star(spark, folder), ["country"])


def items_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Return units sold per country, highest first."""
    units = open_star(spark, folder).totals(["country"], sold_items="quantity")
    return units.orderBy(desc("sold_items"))


def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue per product category."""
    return measures.revenue_by(open_star(spark, folder), ["product_categories"])


def revenue_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Return total spend for each customer who has placed an order."""
    return measures.revenue_by(
        open_star(spark, folder), rankings.CUSTOMER_COLUMNS, "total_spend"
    )


def category_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product category's share of overall sales."""
    return measures.share_of_sales(open_star(spark, folder), "product_categories")


def top_products(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Rank the top ``n`` product names by revenue."""
    return rankings.top_n_by_revenue(
        open_star(spark, folder), ["product_name"], n, "rank_products"
    )


def bottom_products(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Return the bottom ``n`` product names by revenue, excluding unsold products."""
    return rankings.bottom_n_by_revenue(open_star(spark, folder), ["product_name"], n)


def top_customers(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Return the top ``n`` customers by revenue."""
    return rankings.top_n_by_revenue(
        open_star(spark, folder), rankings.CUSTOMER_COLUMNS, n
    )


def fewest_order_customers(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """Return the ``n`` customers with the fewest orders, excluding those with none."""
    return rankings.fewest_order_customers(open_star(spark, folder), n)


def top_products_per_country(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Rank the top ``n`` product names by revenue within each country and year."""
    return rankings.top_products_per_country(open_star(spark, folder), n)


def product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Assign products to ABC (Pareto) classes by cumulative revenue share."""
    return rankings.product_abc_classes(open_star(spark, folder))


def sales_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales, distinct customers and units per month."""
    return trends.sales_by_month(open_star(spark, folder))


def sales_by_year_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly metrics keyed by year and month number, in chronological order."""
    return sales_by_month(spark, folder).drop("order_date", "month_label")


def sales_by_month_label(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly metrics keyed by a label such as ``2023-Jan``, sorted lexicographically."""
    monthly_sales = sales_by_month(spark, folder).withColumn(
        "order_date", col("month_label")
    )
    return monthly_sales.drop("order_year", "order_month", "month_label").orderBy(
        "order_date"
    )


def cumulative_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly sales with a running total and running average price."""
    return trends.cumulative_sales(open_star(spark, folder))


def yearly_product_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each product name's yearly sales with its previous year and its own average."""
    return trends.yearly_performance(open_star(spark, folder), "product_name")


def revenue_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each category's yearly sales change into volume, price, new and lost products."""
    return trends.revenue_bridge(open_star(spark, folder), "product_categories")


def rolling_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return gap-filled daily sales with trailing 7-day sales and 30-day active customers."""
    return trends.rolling_daily_sales(open_sales(spark, folder))


def product_cost_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Count current products per cost range."""
    return segments.product_cost_bands(open_layers(spark, folder).products)


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Count VIP, regular and new customers, segmented by spend and length of order history."""
    return segments.customer_segments(open_star(spark, folder))


def customer_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each customer quintile scores (1 to 5) for recency, frequency and monetary value."""
    layers = open_layers(spark, folder)
    return segments.customer_rfm_scores(layers.star, layers.as_of)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly retention and sales for customer cohorts defined by first order month."""
    return segments.cohort_retention(open_sales(spark, folder))


def segment_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Count customer transitions between New, Regular and VIP from one year-end to the next."""
    return segments.segment_migration(open_sales(spark, folder))


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Build the sales cube over year, country and category, including all subtotals."""
    return cube.sales_cube(open_star(spark, folder))


def margin_at_order_date(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly margin per product line, using the cost in effect on each order date."""
    silver = open_layers(spark, folder).silver
    return operations.margin_at_order_date(
        silver("crm_sales_details"), silver("crm_prd_info")
    )


def shipping_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize days to ship and count order lines shipped past due, per country and year."""
    return operations.shipping_performance(open_star(spark, folder))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Return product pairs that co-occur in orders, with their lift."""
    return baskets.products_bought_together(
        open_layers(spark, folder).bronze("crm_sales_details")
    )


def frequent_product_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Return frequent itemsets of two to four products as bundle candidates."""
    return baskets.frequent_product_sets(
        open_layers(spark, folder).bronze("crm_sales_details")
    )


def approx_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct customers and orders per month, year and overall from stored sketches."""
    output_path = new_scratch_path(spark, "monthly-sketches")
    stored_sketches = sketches.store_monthly_sketches(
        open_sales(spark, folder), output_path
    )
    return sketches.distinct_counts(stored_sketches)


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quartiles and upper percentiles of order value per year."""
    return sketches.order_value_quantiles(open_sales(spark, folder))


def approx_heavy_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy-hitter customer and product keys in the raw order lines, with estimated counts."""
    raw_sales = open_layers(spark, folder).bronze("crm_sales_details")
    return sketches.find_heavy_hitters(raw_sales, ["sls_cust_id", "sls_prd_key"])
