-- The latest record of each customer; on equal dates, that of the latest delivery.
WITH records AS (
    SELECT * REPLACE (
        trim(cst_firstname, ' ') AS cst_firstname,
        trim(cst_lastname, ' ') AS cst_lastname,
        coalesce(MAP {'S': 'Single', 'M': 'Married'}[upper(trim(cst_marital_status, ' '))], 'n/a')
            AS cst_marital_status,
        coalesce(MAP {'F': 'Female', 'M': 'Male'}[upper(trim(cst_gndr, ' '))], 'n/a') AS cst_gndr
    )
    FROM (FROM crm_cust_info UNION ALL BY NAME FROM crm_cust_delta)
)
SELECT DISTINCT ON (cst_id) *
FROM records
WHERE cst_id IS NOT NULL
ORDER BY cst_id, cst_create_date DESC NULLS LAST, delivery_no DESC NULLS LAST,
    cst_key DESC NULLS LAST, cst_firstname DESC NULLS LAST, cst_lastname DESC NULLS LAST,
    cst_marital_status DESC, cst_gndr DESC
