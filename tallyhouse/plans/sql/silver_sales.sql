-- Every order line with real dates and a repaired amount and price.
SELECT raw.* REPLACE (
    if(raw.sls_order_dt BETWEEN 1e7 AND 99999999,
        try_strptime(raw.sls_order_dt::TEXT, '%Y%m%d')::DATE, NULL) AS sls_order_dt,
    if(raw.sls_ship_dt BETWEEN 1e7 AND 99999999,
        try_strptime(raw.sls_ship_dt::TEXT, '%Y%m%d')::DATE, NULL) AS sls_ship_dt,
    if(raw.sls_due_dt BETWEEN 1e7 AND 99999999,
        try_strptime(raw.sls_due_dt::TEXT, '%Y%m%d')::DATE, NULL) AS sls_due_dt,
    coalesce(
        abs(raw.sls_price::BIGINT) * raw.sls_quantity, if(raw.sls_sales > 0, raw.sls_sales, NULL)
    ) AS sls_sales,
    if(raw.sls_price > 0, raw.sls_price, raw.sls_sales::BIGINT // nullif(raw.sls_quantity, 0))
        AS sls_price
), TIMESTAMP '2026-02-01 12:00:00' AS dwh_create_date
FROM crm_sales_details AS raw
