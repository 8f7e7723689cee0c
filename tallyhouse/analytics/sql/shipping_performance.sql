SELECT
    country,
    year(order_date)::INT AS order_year,
    count(*) AS line_count,
    avg(days) AS avg_days,
    list(days ORDER BY days)[(count(*) + 1) // 2] AS median_days,
    list(days ORDER BY days)[(count(*) * 9 + 9) // 10] AS p90_days,
    count(*) FILTER (shipping_date > due_date) AS shipped_after_due
FROM (SELECT *, (shipping_date - order_date)::INT AS days FROM described_sales)
WHERE days >= 0
GROUP BY country, order_year
