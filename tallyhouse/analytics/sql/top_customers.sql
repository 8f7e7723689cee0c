SELECT * RENAME (total_spend AS total_revenue)
FROM revenue_by_customer
ORDER BY total_spend DESC NULLS LAST, customer_key NULLS FIRST
LIMIT 10
