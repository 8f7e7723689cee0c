WITH sold AS (
    SELECT product_key, sum(sales_amount) AS revenue
    FROM fact_sales
    WHERE product_key IS NOT NULL
    GROUP BY ALL
    HAVING revenue > 0
),
ranked AS (
    SELECT
        *,
        row_number() OVER best_first AS sales_rank,
        sum(revenue) OVER best_first - revenue AS ahead,
        sum(revenue) OVER () AS overall
    FROM sold
    WINDOW best_first AS (ORDER BY revenue DESC, product_key)
)
SELECT
    product_key,
    revenue::BIGINT AS total_sales,
    sales_rank,
    (ahead + revenue) / overall AS cumulative_share,
    if(ahead * 100 < overall * 80, 'A', if(ahead * 100 < overall * 95, 'B', 'C')) AS abc_class
FROM ranked
