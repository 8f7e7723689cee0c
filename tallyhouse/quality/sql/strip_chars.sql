SELECT cid AS raw_value, translate(cid, '-', '') AS clean_value, count(*) AS row_count
FROM erp_loc_a101
GROUP BY ALL
