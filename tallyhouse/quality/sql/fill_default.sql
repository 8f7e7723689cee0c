SELECT prd_cost AS raw_value, coalesce(prd_cost, 0) AS clean_value, count(*) AS row_count
FROM crm_prd_info
GROUP BY ALL
