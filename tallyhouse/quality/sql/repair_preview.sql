SELECT
    layer,
    amount AS old_sls_sales,
    coalesce(abs(price) * units, if(amount > 0, amount, NULL)) AS sls_sales,
    units AS sls_quantity,
    price AS old_sls_price,
    if(price > 0, price, amount // nullif(units, 0)) AS sls_price
FROM (
    SELECT 'bronze', sls_sales, sls_quantity, sls_price FROM crm_sales_details
    UNION
    SELECT 'silver', sls_sales, sls_quantity, sls_price FROM silver_sales
) AS triples (layer, amount, units, price)
