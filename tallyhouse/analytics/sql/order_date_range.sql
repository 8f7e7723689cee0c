SELECT
    min(sls_order_dt) AS first_order,
    max(sls_order_dt) AS last_order,
    date_diff('month', first_order, last_order)::INT AS month_length_order
FROM silver_sales
