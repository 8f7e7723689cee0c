WITH years AS (
    SELECT year(order_date)::INT AS order_year, product_name, sum(sales_amount)::BIGINT AS revenue
    FROM described_sales
    WHERE order_year IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT
        *,
        lag(revenue) OVER (own_years ORDER BY order_year) AS before,
        (sum(revenue) OVER own_years // nullif(count(revenue) OVER own_years, 0))::BIGINT AS mean
    FROM years
    WINDOW own_years AS (PARTITION BY product_name)
)
SELECT
    order_year,
    product_name,
    revenue AS current_sales,
    before AS previous_year,
    revenue - before AS diff_previous_year,
    if(revenue > before, 'Increase', if(revenue < before, 'Decrease', 'No change'))
        AS previous_year_change,
    mean AS avg_sales,
    revenue - mean AS diff_avg,
    if(revenue > mean, 'Above Average', if(revenue < mean, 'Below Average', 'Average'))
        AS avg_change
FROM compared
ORDER BY product_name NULLS FIRST, order_year
