SELECT
    sls_sales,
    sls_quantity,
    sls_price,
    if(sls_price > 0, sls_price, sls_sales::BIGINT // nullif(sls_quantity, 0)) AS clean_value,
    count(*) AS row_count
FROM crm_sales_details
GROUP BY ALL
