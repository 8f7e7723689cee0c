SELECT product_categories, subcategories, product_name
FROM dim_products
GROUP BY ALL
ORDER BY ALL NULLS FIRST
