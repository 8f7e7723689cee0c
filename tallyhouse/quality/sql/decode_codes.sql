WITH cells (column_name, raw_value, words) AS (
    SELECT 'cst_marital_status', cst_marital_status, MAP {'S': 'Single', 'M': 'Married'}
    FROM crm_cust_info
    UNION ALL
    SELECT 'cst_gndr', cst_gndr, MAP {'F': 'Female', 'M': 'Male'}
    FROM crm_cust_info
    UNION ALL
    SELECT 'prd_line', prd_line,
        MAP {'M': 'Mountain', 'R': 'Road', 'S': 'Other Sales', 'T': 'Touring'}
    FROM crm_prd_info
    UNION ALL
    SELECT 'gen', gen, MAP {'F': 'Female', 'FEMALE': 'Female', 'M': 'Male', 'MALE': 'Male'}
    FROM erp_cust_az12
)
SELECT
    column_name,
    raw_value,
    coalesce(words[upper(trim(raw_value, ' '))], 'n/a') AS clean_value,
    count(*) AS row_count
FROM cells
GROUP BY ALL
