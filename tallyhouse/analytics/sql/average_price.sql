SELECT (sum(price) // nullif(count(price), 0))::BIGINT AS average_price FROM fact_sales
