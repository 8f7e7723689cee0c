WITH lines (place, order_number, undated, amount, units) AS (
    SELECT 1, sls_ord_num, sls_order_dt IS NULL, sls_sales, sls_quantity FROM crm_sales_details
    UNION ALL SELECT 2, sls_ord_num, sls_order_dt IS NULL, sls_sales, sls_quantity FROM silver_sales
    UNION ALL SELECT 3, order_number, order_date IS NULL, sales_amount, quantity FROM fact_sales
)
SELECT
    layer,
    count(undated) AS row_count,
    count(DISTINCT order_number) AS total_orders,
    count(*) FILTER (undated) AS undated_rows,
    coalesce(sum(amount), 0)::BIGINT AS total_sales,
    coalesce(sum(units), 0)::BIGINT AS total_quantity,
    row_count - lag(row_count) OVER (ORDER BY place) AS row_change,
    total_sales - lag(total_sales) OVER (ORDER BY place) AS sales_change
FROM (VALUES (1, 'bronze'), (2, 'silver'), (3, 'gold')) AS layers (place, layer)
LEFT JOIN lines USING (place)
GROUP BY place, layer
