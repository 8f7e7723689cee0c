SELECT
    product_categories,
    count(*) AS total_products,
    (sum(cost) // count(*))::BIGINT AS avg_product_cost
FROM dim_products
GROUP BY ALL
ORDER BY product_categories DESC NULLS LAST
