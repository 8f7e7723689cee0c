WITH lines AS (
    SELECT *, row_number() OVER () AS line_no
    FROM silver_sales
    WHERE sls_order_dt IS NOT NULL AND sls_sales IS NOT NULL AND sls_quantity IS NOT NULL
),
costed AS (
    SELECT DISTINCT ON (line_no) sls_order_dt, sls_sales, sls_quantity, prd_cost, prd_line
    FROM lines
    LEFT JOIN silver_products
        ON upper(rtrim(prd_key, ' ')) = upper(rtrim(sls_prd_key, ' '))
        AND sls_order_dt BETWEEN prd_start_dt AND coalesce(prd_end_dt, DATE 'infinity')
    ORDER BY line_no, prd_start_dt DESC, prd_cost DESC, prd_line DESC
)
SELECT
    date_trunc('month', sls_order_dt)::DATE AS order_month,
    prd_line AS product_line,
    count(*) AS line_count,
    sum(sls_sales)::BIGINT AS total_sales,
    sum(sls_quantity::BIGINT * prd_cost)::BIGINT AS total_cost,
    total_sales - total_cost AS margin
FROM costed
GROUP BY order_month, product_line
