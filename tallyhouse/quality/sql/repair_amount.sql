SELECT
    sls_sales,
    sls_quantity,
    sls_price,
    coalesce(abs(sls_price::BIGINT) * sls_quantity, if(sls_sales > 0, sls_sales, NULL))
        AS clean_value,
    count(*) AS row_count
FROM crm_sales_details
GROUP BY ALL
