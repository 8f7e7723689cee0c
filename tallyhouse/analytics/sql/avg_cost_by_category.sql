SELECT * EXCLUDE (total_products) FROM products_by_category ORDER BY avg_product_cost DESC
