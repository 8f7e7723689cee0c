WITH keys (link_name, side, key) AS (
    SELECT 'sales_customer', 'left', sls_cust_id::TEXT FROM silver_sales
    UNION ALL SELECT 'sales_customer', 'right', cst_id::TEXT FROM silver_customers
    UNION ALL SELECT 'sales_product', 'left', sls_prd_key FROM silver_sales
    UNION ALL SELECT 'sales_product', 'right', prd_key FROM silver_products WHERE prd_end_dt IS NULL
    UNION ALL SELECT 'customer_demographics', 'left', cst_key FROM silver_customers
    UNION ALL SELECT 'customer_demographics', 'right', cid FROM silver_demographics
    UNION ALL SELECT 'customer_location', 'left', cst_key FROM silver_customers
    UNION ALL SELECT 'customer_location', 'right', cid FROM silver_locations
    UNION ALL SELECT 'product_category', 'left', cat_id FROM silver_products WHERE prd_end_dt IS NULL
    UNION ALL SELECT 'product_category', 'right', id FROM silver_categories
), counted AS (
    SELECT link_name, upper(rtrim(key, ' ')) AS key_value,
        count(*) FILTER (side = 'left') AS left_rows, count(*) FILTER (side = 'right') AS right_rows
    FROM keys
    GROUP BY ALL
)
SELECT
    link_name,
    key_value,
    CASE
        WHEN key_value IS NULL THEN 'null_key'
        WHEN right_rows = 0 THEN 'left_only'
        WHEN left_rows = 0 THEN 'right_only'
        WHEN right_rows > 1 THEN 'multiplied'
    END AS finding,
    left_rows,
    right_rows
FROM counted
WHERE finding IS NOT NULL
