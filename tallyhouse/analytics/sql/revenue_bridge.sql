WITH yearly AS (
    SELECT product_categories, product_key, year(order_date)::INT AS order_year,
        sum(sales_amount) AS s, sum(quantity) AS q
    FROM described_sales
    WHERE order_date IS NOT NULL AND product_key IS NOT NULL AND sales_amount IS NOT NULL
        AND quantity > 0
    GROUP BY ALL
), year_before AS (
    SELECT product_categories, product_key, order_year + 1 AS order_year, s AS s0, q AS q0
    FROM yearly
)
SELECT
    coalesce(yearly.product_categories, year_before.product_categories) AS product_categories,
    order_year,
    coalesce(sum(s0), 0)::BIGINT AS previous_sales,
    coalesce(sum(s) FILTER (s0 IS NULL), 0)::BIGINT AS new_sales,
    coalesce(sum(s0) FILTER (s IS NULL), 0)::BIGINT AS lost_sales,
    coalesce(sum(q * s0 // q0 - s0), 0)::BIGINT AS volume_effect,
    coalesce(sum(s - q * s0 // q0), 0)::BIGINT AS price_effect,
    coalesce(sum(s), 0)::BIGINT AS current_sales
FROM yearly
FULL JOIN year_before USING (product_key, order_year)
WHERE order_year > (SELECT min(order_year) FROM yearly)
    AND order_year <= (SELECT max(order_year) FROM yearly)
GROUP BY ALL
