WITH months AS (
    SELECT
        date_trunc('month', order_date)::DATE AS month,
        sum(sales_amount)::BIGINT AS revenue,
        (sum(price) // nullif(count(price), 0))::BIGINT AS mean_price
    FROM fact_sales
    GROUP BY ALL
)
SELECT
    own.month AS order_date,
    own.revenue AS total_sales,
    own.mean_price AS average_price,
    sum(past.revenue)::BIGINT AS running_total_sales,
    (sum(past.mean_price) // nullif(count(past.mean_price), 0))::BIGINT AS moving_average_price
FROM months AS own
JOIN months AS past ON past.month <= own.month
GROUP BY ALL
