SELECT customer_key, first_name, last_name, count(DISTINCT order_number) AS total_orders
FROM described_sales
GROUP BY ALL
ORDER BY total_orders, customer_key NULLS FIRST
LIMIT 3
