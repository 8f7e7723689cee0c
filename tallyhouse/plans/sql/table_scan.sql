SELECT * FROM dim_products ORDER BY product_number NULLS FIRST
