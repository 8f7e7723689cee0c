SELECT *, translate(raw_value[:5], '-', '_') AS cat_id, raw_value[7:] AS prd_key
FROM (SELECT prd_key AS raw_value, count(*) AS row_count FROM crm_prd_info GROUP BY ALL)
