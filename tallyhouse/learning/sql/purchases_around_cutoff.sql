-- Who bought which product, and whether before the cut-off.
SELECT DISTINCT sls_cust_id, upper(rtrim(sls_prd_key, ' ')), sls_order_dt < DATE '2025-07-01'
FROM silver_sales
WHERE sls_cust_id IS NOT NULL AND sls_prd_key IS NOT NULL AND sls_order_dt IS NOT NULL
