SELECT * FROM described_sales WHERE customer_key IS NULL OR product_key IS NULL
