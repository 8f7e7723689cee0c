SELECT
    row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, product_name NULLS FIRST)::INT
        AS rank_products,
    *
FROM revenue_by_product_name
ORDER BY rank_products
LIMIT 5
