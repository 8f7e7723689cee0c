SELECT country, sum(sales_amount)::BIGINT AS total_sales, sum(quantity)::BIGINT AS sold_items
FROM described_sales
GROUP BY ALL
ORDER BY total_sales DESC NULLS LAST
