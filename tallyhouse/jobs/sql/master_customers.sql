WITH people AS (
    SELECT
        cluster_id AS person_id,
        cluster_size AS account_count,
        any_value(nullif(nullif(customer_number, ''), 'n/a') ORDER BY age) AS customer_number,
        any_value(nullif(nullif(first_name, ''), 'n/a') ORDER BY age) AS first_name,
        any_value(nullif(nullif(last_name, ''), 'n/a') ORDER BY age) AS last_name,
        any_value(nullif(nullif(country, ''), 'n/a') ORDER BY age) AS country,
        any_value(nullif(nullif(marital_status, ''), 'n/a') ORDER BY age) AS marital_status,
        any_value(nullif(nullif(gender, ''), 'n/a') ORDER BY age) AS gender,
        any_value(birthdate ORDER BY age) AS birthdate,
        min(create_date) AS create_date
    FROM (
        SELECT *, row_number() OVER (ORDER BY create_date DESC NULLS LAST, customer_key DESC) AS age
        FROM dim_customers
    )
    JOIN customer_identity_clusters USING (customer_id)
    GROUP BY ALL
), activity AS (
    SELECT
        cluster_id AS person_id,
        count(DISTINCT sls_ord_num) AS orders,
        sum(sls_sales)::BIGINT AS total_sales,
        if(date_diff('month', min(sls_order_dt), max(sls_order_dt)) >= 12 AND count(sls_sales) > 0,
            if(sum(sls_sales) > 5000, 'VIP', 'Regular'), 'New') AS customer_segment
    FROM silver_sales
    JOIN customer_identity_clusters ON customer_id = sls_cust_id
    GROUP BY ALL
)
SELECT people.*, coalesce(orders, 0) AS total_orders, total_sales, customer_segment
FROM people
LEFT JOIN activity USING (person_id)
