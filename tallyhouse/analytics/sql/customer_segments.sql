WITH histories AS (
    SELECT
        customer_key,
        sum(sales_amount) AS spend,
        date_diff('month', min(order_date), max(order_date)) AS months
    FROM fact_sales
    GROUP BY ALL
)
SELECT
    if(months >= 12 AND spend IS NOT NULL, if(spend > 5000, 'VIP', 'Regular'), 'New')
        AS customer_segment,
    count(customer_key) AS total_customers
FROM histories
GROUP BY ALL
