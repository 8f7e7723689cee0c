WITH calendar AS (
    SELECT unnest(generate_series(first_order, last_order, INTERVAL 1 DAY))::DATE AS order_date
    FROM order_date_range
)
SELECT
    order_date,
    coalesce(sum(sls_sales) FILTER (sls_order_dt = order_date), 0)::BIGINT AS total_sales,
    coalesce(sum(sls_sales) FILTER (sls_order_dt > order_date - 7), 0)::BIGINT AS sales_7d,
    count(DISTINCT sls_cust_id) AS customers_30d
FROM calendar
LEFT JOIN silver_sales ON sls_order_dt BETWEEN order_date - 29 AND order_date
GROUP BY order_date
