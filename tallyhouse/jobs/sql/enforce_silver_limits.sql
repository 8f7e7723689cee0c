WITH checked (place, texts, dates) AS (
    SELECT 1, [cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr], []::INT[]
    FROM silver_customers
    UNION ALL SELECT 2, [cat_id, prd_key, prd_nm, prd_line], [] FROM silver_products
    UNION ALL SELECT 3, [sls_ord_num, sls_prd_key], [sls_order_dt, sls_ship_dt, sls_due_dt]
    FROM crm_sales_details
    UNION ALL SELECT 4, [cid, gen], [] FROM silver_demographics
    UNION ALL SELECT 5, [cid, cntry], [] FROM silver_locations
    UNION ALL SELECT 6, [id, cat, subcat, maintenance], [] FROM silver_categories
), measured AS (
    SELECT
        place,
        list_max([length(text) FOR text IN texts]) AS longest,
        len([d FOR d IN dates
            IF d BETWEEN 1e7 AND 99999999 AND try_strptime(d::TEXT, '%Y%m%d') IS NULL]) AS bad_dates
    FROM checked
), counted AS (
    SELECT
        place,
        table_name,
        count(*) FILTER (longest > 50) AS too_long_rows,
        max(longest)::INT AS longest_text,
        count(*) FILTER (bad_dates > 0) AS bad_date_rows,
        count(bad_dates) AS cleaned_rows
    FROM (VALUES (1, 'crm_cust_info'), (2, 'crm_prd_info'), (3, 'crm_sales_details'),
        (4, 'erp_cust_az12'), (5, 'erp_loc_a101'), (6, 'erp_px_cat_g1v2')
    ) AS load (place, table_name)
    LEFT JOIN measured USING (place)
    GROUP BY ALL
)
SELECT
    table_name,
    too_long_rows,
    longest_text,
    bad_date_rows,
    CASE WHEN place = stop THEN 'failed' WHEN place > stop THEN 'skipped' ELSE 'loaded' END
        AS status,
    if(status = 'loaded', cleaned_rows, NULL) AS row_count
FROM (SELECT *, min(place) FILTER (too_long_rows + bad_date_rows > 0) OVER () AS stop FROM counted)
