SELECT product_name, count(quantity) AS quantity_sold
FROM described_sales
GROUP BY ALL
ORDER BY product_name NULLS FIRST
