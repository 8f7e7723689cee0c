SELECT month_label AS order_date, total_sales, total_customers, total_quantity
FROM sales_by_month
ORDER BY month_label
