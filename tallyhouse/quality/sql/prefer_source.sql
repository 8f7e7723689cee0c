SELECT cst_id AS customer_id, gen AS gender, count(*) AS row_count
FROM customers_with_demographics
WHERE cst_gndr = 'n/a' AND gen <> 'n/a'
GROUP BY ALL
