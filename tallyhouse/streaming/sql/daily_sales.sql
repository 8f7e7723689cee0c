-- The lines, sales and units of each order date.
SELECT
    sls_order_dt AS order_date,
    count(*) AS line_count,
    sum(sls_sales)::BIGINT AS total_sales,
    sum(sls_quantity)::BIGINT AS total_quantity
FROM silver_sales
GROUP BY ALL
