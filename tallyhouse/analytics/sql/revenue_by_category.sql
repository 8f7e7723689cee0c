SELECT product_categories, sum(sales_amount)::BIGINT AS total_revenue
FROM described_sales
GROUP BY ALL
ORDER BY total_revenue DESC NULLS LAST
