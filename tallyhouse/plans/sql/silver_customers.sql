-- The latest record of each customer.
SELECT DISTINCT ON (cst_id) *, TIMESTAMP '2026-02-01 12:00:00' AS dwh_create_date
FROM standardized_customer_records
WHERE cst_id IS NOT NULL
ORDER BY cst_id, cst_create_date DESC NULLS LAST, cst_key DESC NULLS LAST,
    cst_firstname DESC NULLS LAST, cst_lastname DESC NULLS LAST,
    cst_marital_status DESC, cst_gndr DESC
