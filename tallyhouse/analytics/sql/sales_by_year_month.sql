SELECT * EXCLUDE (order_date, month_label) FROM sales_by_month ORDER BY order_year, order_month
