SELECT customer_id AS cst_id, count(*) AS row_count
FROM dim_customers
GROUP BY ALL
HAVING row_count > 1
