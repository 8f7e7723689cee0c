-- The latest record of each customer, and how many there were.
SELECT * EXCLUDE (dwh_create_date)
FROM silver_customers
JOIN (SELECT cst_id, count(*) AS records_seen FROM crm_cust_info GROUP BY ALL) USING (cst_id)
