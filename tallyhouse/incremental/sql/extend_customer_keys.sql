-- Customers are numbered by the delivery that first holds them, then by id.
WITH first_seen AS (
    SELECT DISTINCT ON (cst_id) cst_id, delivery_no
    FROM (FROM crm_cust_info UNION ALL BY NAME FROM crm_cust_delta)
    WHERE cst_id IS NOT NULL
    ORDER BY cst_id, delivery_no NULLS FIRST
)
SELECT
    cst_id AS customer_id,
    row_number() OVER (ORDER BY delivery_no NULLS FIRST, cst_id) AS customer_key,
    delivery_no
FROM first_seen
