-- Each customer's last order before the cut-off, and whether another followed in half a year.
SELECT
    sls_cust_id,
    max(sls_order_dt) FILTER (sls_order_dt < DATE '2025-07-01') AS latest,
    bool_or(sls_order_dt BETWEEN DATE '2025-07-01' AND DATE '2025-12-31')
FROM silver_sales
WHERE sls_cust_id IS NOT NULL
GROUP BY ALL
HAVING latest IS NOT NULL
