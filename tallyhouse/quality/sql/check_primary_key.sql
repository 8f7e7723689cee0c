SELECT table_name, key_value, count(*) AS row_count
FROM (
    SELECT 'crm_prd_info' AS table_name, prd_id AS key_value FROM crm_prd_info
    UNION ALL
    SELECT 'crm_cust_info', cst_id FROM crm_cust_info
)
GROUP BY ALL
HAVING row_count > 1 OR key_value IS NULL
