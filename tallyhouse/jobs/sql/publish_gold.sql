-- The width, size and null cells of each gold table.
WITH counted AS (
    SELECT 'dim_customers' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM dim_customers
    UNION ALL BY NAME
    SELECT 'dim_products' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM dim_products
    UNION ALL BY NAME
    SELECT 'fact_sales' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM fact_sales
    UNION ALL BY NAME
    SELECT 'report_customers' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM report_customers
    UNION ALL BY NAME
    SELECT 'report_products' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM report_products
)
SELECT
    table_name,
    count(*)::INT AS column_count,
    row_count,
    sum(row_count - filled)::BIGINT AS null_cells
FROM (UNPIVOT counted ON * EXCLUDE (table_name, row_count) INTO NAME column_name VALUE filled)
GROUP BY table_name, row_count
