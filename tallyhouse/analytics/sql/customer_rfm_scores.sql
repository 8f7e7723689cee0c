WITH customers AS (
    SELECT customer_key, recency, total_orders, coalesce(total_sales, 0) AS total_sales
    FROM report_customers
    WHERE customer_key IS NOT NULL
)
SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency DESC) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY total_orders) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY total_sales) - 1) // count(*) OVER ())::INT AS monetary_score
FROM customers
