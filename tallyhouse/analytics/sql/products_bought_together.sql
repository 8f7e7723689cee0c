WITH contents AS (SELECT *, count(*) OVER (PARTITION BY product) AS orders FROM order_contents)
SELECT
    a.product AS product_a,
    b.product AS product_b,
    count(*) AS pair_orders,
    a.orders AS orders_a,
    b.orders AS orders_b,
    count(*)::DOUBLE * (SELECT count(DISTINCT order_number) FROM order_contents)
        / (a.orders::DOUBLE * b.orders) AS lift
FROM contents AS a
JOIN contents AS b ON a.order_number = b.order_number AND a.product < b.product
GROUP BY a.product, b.product, a.orders, b.orders
HAVING count(*) >= 3
