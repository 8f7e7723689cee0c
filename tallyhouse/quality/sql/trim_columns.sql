SELECT column_name, raw_value, trim(raw_value, ' ') AS clean_value, count(*) AS row_count
FROM crm_cust_info
UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (cst_firstname, cst_lastname))
GROUP BY ALL
