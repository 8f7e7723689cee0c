WITH described AS (
    SELECT 'dim_customers' AS table_name, row_number() OVER () AS place, *
    FROM (DESCRIBE FROM dim_customers)
    UNION ALL SELECT 'dim_products', row_number() OVER (), * FROM (DESCRIBE FROM dim_products)
    UNION ALL SELECT 'fact_sales', row_number() OVER (), * FROM (DESCRIBE FROM fact_sales)
),
nulls AS (
    SELECT 'dim_customers' AS table_name, count(*) - count(COLUMNS(*)) FROM dim_customers
    UNION ALL BY NAME
    SELECT 'dim_products' AS table_name, count(*) - count(COLUMNS(*)) FROM dim_products
    UNION ALL BY NAME
    SELECT 'fact_sales' AS table_name, count(*) - count(COLUMNS(*)) FROM fact_sales
)
SELECT
    table_name,
    column_name,
    place::INT AS ordinal_position,
    coalesce(MAP {'VARCHAR': 'string', 'INTEGER': 'int'}[column_type], lower(column_type))
        AS data_type,
    null_count
FROM (UNPIVOT nulls ON * EXCLUDE (table_name) INTO NAME column_name VALUE null_count)
JOIN described USING (table_name, column_name)
