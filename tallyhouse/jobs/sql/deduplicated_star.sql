WITH one_per_customer AS (
    SELECT * REPLACE (row_number() OVER (ORDER BY customer_key) AS customer_key)
    FROM (
        SELECT DISTINCT ON (customer_id) *
        FROM dim_customers
        ORDER BY (coalesce(country, 'n/a') = 'n/a')::INT + (gender = 'n/a')::INT
            + (birthdate IS NULL)::INT, customer_key DESC
    )
), one_per_product AS (
    SELECT * REPLACE (row_number() OVER (ORDER BY product_key) AS product_key)
    FROM (
        SELECT DISTINCT ON (upper(rtrim(product_number, ' '))) *
        FROM dim_products
        ORDER BY product_key DESC
    )
)
SELECT
    sls_ord_num AS order_number, product_key, customer_key, sls_order_dt AS order_date,
    sls_ship_dt AS shipping_date, sls_due_dt AS due_date, sls_sales AS sales_amount,
    sls_quantity AS quantity, sls_price AS price, customer_id, country, gender, birthdate,
    product_id, product_number, product_categories, subcategories
FROM silver_sales
LEFT JOIN one_per_product ON upper(rtrim(product_number, ' ')) = upper(rtrim(sls_prd_key, ' '))
LEFT JOIN one_per_customer ON customer_id = sls_cust_id
