SELECT
    country,
    year(order_date)::INT AS order_year,
    row_number() OVER (
        PARTITION BY country, order_year ORDER BY sum(sales_amount) DESC, product_name
    )::INT AS rank_products,
    product_name,
    sum(sales_amount)::BIGINT AS total_revenue
FROM described_sales
WHERE order_date IS NOT NULL AND sales_amount IS NOT NULL AND product_name IS NOT NULL
GROUP BY country, order_year, product_name
QUALIFY rank_products <= 5
