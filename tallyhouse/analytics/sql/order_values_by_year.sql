-- The sorted values of all orders, by the year in which each began.
SELECT began, list(value ORDER BY value)
FROM (
    SELECT year(min(sls_order_dt)) AS began, sum(sls_sales)::BIGINT AS value
    FROM silver_sales
    WHERE sls_ord_num IS NOT NULL AND sls_order_dt IS NOT NULL AND sls_sales IS NOT NULL
    GROUP BY sls_ord_num
)
GROUP BY ALL
