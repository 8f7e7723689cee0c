-- The measures by which customers are clustered.
SELECT customer_key, greatest(recency, 0), total_orders, greatest(total_sales, 0)
FROM report_customers
WHERE customer_key IS NOT NULL
