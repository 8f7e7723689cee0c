SELECT
    month AS order_date,
    year(month)::INT AS order_year,
    month(month)::INT AS order_month,
    strftime(month, '%Y-%b') AS month_label,
    sum(sales_amount)::BIGINT AS total_sales,
    count(DISTINCT customer_key) AS total_customers,
    sum(quantity)::BIGINT AS total_quantity
FROM (SELECT * EXCLUDE (order_date), date_trunc('month', order_date)::DATE AS month FROM fact_sales)
WHERE month IS NOT NULL
GROUP BY month
ORDER BY month
