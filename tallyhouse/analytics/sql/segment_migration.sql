WITH years AS (
    SELECT DISTINCT year(sls_order_dt)::INT AS order_year
    FROM silver_sales
    WHERE sls_cust_id IS NOT NULL
),
year_ends AS (
    SELECT
        order_year,
        sls_cust_id,
        if(
            date_diff('month', min(sls_order_dt), max(sls_order_dt)) >= 12,
            if(sum(sls_sales) > 5000, 'VIP', 'Regular'),
            'New'
        ) AS to_segment
    FROM years
    JOIN silver_sales ON year(sls_order_dt) <= order_year
    WHERE sls_cust_id IS NOT NULL
    GROUP BY order_year, sls_cust_id
),
moves AS (
    SELECT *, lag(to_segment) OVER (PARTITION BY sls_cust_id ORDER BY order_year) AS from_segment
    FROM year_ends
)
SELECT order_year, from_segment, to_segment, count(*) AS total_customers
FROM moves
GROUP BY ALL
