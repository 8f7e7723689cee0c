SELECT column_name, sls_ord_num, nullif(day, 0) AS bad_value
FROM crm_sales_details
UNPIVOT (day FOR column_name IN (sls_order_dt, sls_ship_dt, sls_due_dt))
WHERE day NOT BETWEEN 19000101 AND 20500101
