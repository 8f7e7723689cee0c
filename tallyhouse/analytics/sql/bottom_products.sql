SELECT *
FROM revenue_by_product_name
ORDER BY total_revenue NULLS FIRST, product_name NULLS FIRST
LIMIT 5
