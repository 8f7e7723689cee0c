SELECT
    column_name,
    raw_value,
    if(raw_value BETWEEN 1e7 AND 99999999, try_strptime(raw_value::TEXT, '%Y%m%d')::DATE, NULL)
        AS clean_value,
    count(*) AS row_count
FROM crm_sales_details
UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (sls_order_dt, sls_ship_dt, sls_due_dt))
GROUP BY ALL
