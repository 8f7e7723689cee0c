SELECT country, sold_items FROM sales_by_country ORDER BY sold_items DESC NULLS LAST
