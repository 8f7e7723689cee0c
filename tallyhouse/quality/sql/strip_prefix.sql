SELECT cid AS raw_value, regexp_replace(cid, '^NAS', '', 'i') AS clean_value, count(*) AS row_count
FROM erp_cust_az12
GROUP BY ALL
