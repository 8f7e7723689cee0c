SELECT count(DISTINCT order_number) AS total_orders FROM fact_sales
