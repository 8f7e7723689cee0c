-- The lines, customers and orders per month, per year and overall, which sketches estimate.
SELECT grain, period, count(*), count(DISTINCT sls_cust_id), count(DISTINCT sls_ord_num)
FROM silver_sales, (
    VALUES
        ('month', date_trunc('month', sls_order_dt)::DATE),
        ('year', date_trunc('year', sls_order_dt)::DATE),
        ('all', NULL)
) AS periods (grain, period)
WHERE sls_order_dt IS NOT NULL
GROUP BY ALL
