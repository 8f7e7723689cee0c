SELECT *
FROM (
    SELECT 'crm_prd_info', 'prd_nm', prd_nm FROM crm_prd_info
    UNION ALL
    SELECT 'crm_cust_info', 'cst_firstname', cst_firstname FROM crm_cust_info
    UNION ALL
    SELECT 'crm_cust_info', 'cst_lastname', cst_lastname FROM crm_cust_info
) AS names (table_name, column_name, column_value)
WHERE starts_with(column_value, ' ') OR ends_with(column_value, ' ')
