SELECT customer_key, first_name, last_name, sum(sales_amount)::BIGINT AS total_spend
FROM described_sales
GROUP BY ALL
ORDER BY total_spend DESC NULLS LAST
