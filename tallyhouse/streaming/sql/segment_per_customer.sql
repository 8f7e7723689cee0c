-- The spend, lifespan and segment of each customer id in the order lines.
SELECT
    sls_cust_id AS customer_id,
    sum(sls_sales)::BIGINT AS total_sales,
    min(sls_order_dt) AS first_order,
    max(sls_order_dt) AS last_order,
    date_diff('month', first_order, last_order)::INT AS lifespan,
    if(lifespan >= 12 AND total_sales IS NOT NULL, if(total_sales > 5000, 'VIP', 'Regular'), 'New')
        AS customer_segment
FROM silver_sales
WHERE sls_cust_id IS NOT NULL
GROUP BY sls_cust_id
