SELECT *, count(*) AS row_count
FROM (
    SELECT * FROM standardized_customer_records
    EXCEPT ALL
    SELECT * EXCLUDE (dwh_create_date) FROM silver_customers
)
GROUP BY ALL
