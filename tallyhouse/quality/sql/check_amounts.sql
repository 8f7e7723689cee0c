SELECT sls_sales, sls_quantity, sls_price
FROM silver_sales
WHERE (sls_quantity > 0 AND sls_price > 0 AND sls_sales = sls_quantity::HUGEINT * sls_price)
    IS NOT TRUE
GROUP BY ALL
ORDER BY ALL NULLS FIRST
