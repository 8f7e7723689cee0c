WITH contradicted AS (
    SELECT DISTINCT cst_id
    FROM customers_with_demographics
    WHERE list_sort([cst_gndr, gen]) = ['Female', 'Male']
)
SELECT *, violations = 0 AS passed
FROM (
    VALUES
        ('join_fanout', (SELECT count(*) FROM check_join_fanout)),
        ('gender_conflict', (SELECT count(*) FROM contradicted)),
        ('missing_customer', (SELECT count(*) - count(customer_key) FROM fact_sales)),
        ('missing_product', (SELECT count(*) - count(product_key) FROM fact_sales)),
        ('missing_dimension', (SELECT count(*) FROM check_foreign_keys))
) AS results (check_name, violations)
