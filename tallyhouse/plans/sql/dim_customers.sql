-- One row per customer and combination of matching ERP rows.
SELECT
    row_number() OVER (ORDER BY cst_id, cntry NULLS FIRST, gender, bdate NULLS FIRST)
        AS customer_key,
    cst_id AS customer_id,
    cst_key AS customer_number,
    cst_firstname AS first_name,
    cst_lastname AS last_name,
    cntry AS country,
    cst_marital_status AS marital_status,
    gender,
    bdate AS birthdate,
    cst_create_date AS create_date
FROM customers_with_demographics
LEFT JOIN silver_locations ON upper(rtrim(cid, ' ')) = upper(rtrim(cst_key, ' '))
