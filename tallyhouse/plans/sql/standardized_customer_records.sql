-- Every CRM customer record, with trimmed names and codes spelt out.
SELECT * REPLACE (
    trim(cst_firstname, ' ') AS cst_firstname,
    trim(cst_lastname, ' ') AS cst_lastname,
    coalesce(MAP {'S': 'Single', 'M': 'Married'}[upper(trim(cst_marital_status, ' '))], 'n/a')
        AS cst_marital_status,
    coalesce(MAP {'F': 'Female', 'M': 'Male'}[upper(trim(cst_gndr, ' '))], 'n/a') AS cst_gndr
)
FROM crm_cust_info
