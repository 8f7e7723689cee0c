-- One row per customer key among the dated sales.
WITH activity AS (
    SELECT
        customer_key,
        count(DISTINCT order_number) AS orders,
        count(DISTINCT product_key) AS products,
        sum(sales_amount)::BIGINT AS spend,
        sum(quantity)::BIGINT AS units,
        max(order_date) AS latest,
        date_diff('month', min(order_date), latest) AS months
    FROM fact_sales
    WHERE order_date IS NOT NULL
    GROUP BY customer_key
)
SELECT
    customer_key,
    customer_number,
    coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS customer_name,
    (2026 - year(birthdate))::INT AS age,
    CASE
        WHEN age < 20 THEN 'Under 20'
        WHEN age < 30 THEN '20-29'
        WHEN age < 40 THEN '30-39'
        WHEN age < 50 THEN '40-49'
        ELSE '50+ Above'
    END AS age_group,
    if(months >= 12 AND spend IS NOT NULL, if(spend > 5000, 'VIP', 'Regular'), 'New')
        AS customer_segment,
    date_diff('month', latest, DATE '2026-02-01')::INT AS recency,
    orders AS total_orders,
    spend AS total_sales,
    if(orders = 0, 0, spend // orders) AS avg_order_value,
    if(months = 0, 0, spend // months) AS avg_monthly_spend,
    units AS quantity_sold,
    products AS total_products,
    latest AS last_order_date,
    months::INT AS lifespan
FROM activity
LEFT JOIN dim_customers USING (customer_key)
