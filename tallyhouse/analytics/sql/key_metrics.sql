SELECT *
FROM (
    VALUES
        ('Total Sales', (FROM total_sales)),
        ('Total Quantity', (FROM total_quantity)),
        ('Average Price', (FROM average_price)),
        ('Total Nr. Orders', (FROM total_orders)),
        ('Total Nr. Products', (FROM total_products)),
        ('Total Nr. Customers', (FROM total_customers)),
        ('Total Nr. Customers Have Ordered', (FROM ordering_customers))
) AS figures (measure_name, measure_value)
