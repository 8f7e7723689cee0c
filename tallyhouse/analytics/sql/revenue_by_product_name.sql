SELECT product_name, sum(sales_amount)::BIGINT AS total_revenue FROM described_sales GROUP BY ALL
