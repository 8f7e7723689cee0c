-- One row per product key among all sales.
WITH activity AS (
    SELECT
        product_key,
        count(DISTINCT order_number) AS orders,
        count(DISTINCT customer_key) AS customers,
        sum(sales_amount)::BIGINT AS revenue,
        sum(quantity)::BIGINT AS units,
        max(order_date) AS latest,
        date_diff('month', min(order_date), latest) AS months,
        avg(sales_amount / nullif(quantity, 0))::DECIMAL(38, 9) AS unit_price
    FROM fact_sales
    GROUP BY product_key
)
SELECT
    product_key,
    product_name,
    product_categories,
    subcategories,
    cost,
    orders AS total_order,
    latest AS last_order_date,
    date_diff('month', latest, DATE '2026-02-01')::INT AS recency_in_months,
    if(revenue >= 10000, if(revenue > 50000, 'High-Performer', 'Mid-Range'), 'Low-Performer')
        AS product_segment,
    revenue AS total_sales,
    units AS total_quantity,
    customers AS total_customers,
    months::INT AS lifespan,
    round(unit_price, 1)::DOUBLE AS avg_selling_price,
    if(orders = 0, 0, revenue // orders) AS avg_order_revenue,
    if(months = 0, 0, revenue // months) AS avg_monthly_revenue
FROM activity
LEFT JOIN dim_products USING (product_key)
