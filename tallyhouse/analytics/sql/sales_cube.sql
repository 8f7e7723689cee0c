SELECT
    grouping(order_year, country, product_categories)::INT AS rolled_up,
    order_year,
    country,
    product_categories,
    sum(sales_amount)::BIGINT AS total_sales,
    sum(quantity)::BIGINT AS total_quantity,
    count(DISTINCT order_number) AS total_orders,
    count(DISTINCT customer_key) AS total_customers
FROM (SELECT *, year(order_date)::INT AS order_year FROM described_sales)
GROUP BY CUBE (order_year, country, product_categories)
HAVING count(*) > 0
