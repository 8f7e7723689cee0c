SELECT *
FROM (
    SELECT 'bronze', 'crm_cust_info', 7, count(*) FROM crm_cust_info
    UNION ALL SELECT 'bronze', 'crm_prd_info', 7, count(*) FROM crm_prd_info
    UNION ALL SELECT 'bronze', 'crm_sales_details', 9, count(*) FROM crm_sales_details
    UNION ALL SELECT 'bronze', 'erp_cust_az12', 3, count(*) FROM erp_cust_az12
    UNION ALL SELECT 'bronze', 'erp_loc_a101', 2, count(*) FROM erp_loc_a101
    UNION ALL SELECT 'bronze', 'erp_px_cat_g1v2', 4, count(*) FROM erp_px_cat_g1v2
    UNION ALL SELECT 'silver', 'crm_cust_info', 8, count(*) FROM silver_customers
    UNION ALL SELECT 'silver', 'crm_prd_info', 9, count(*) FROM silver_products
    UNION ALL SELECT 'silver', 'crm_sales_details', 10, count(*) FROM silver_sales
    UNION ALL SELECT 'silver', 'erp_cust_az12', 4, count(*) FROM silver_demographics
    UNION ALL SELECT 'silver', 'erp_loc_a101', 3, count(*) FROM silver_locations
    UNION ALL SELECT 'silver', 'erp_px_cat_g1v2', 5, count(*) FROM silver_categories
    UNION ALL SELECT 'gold', 'dim_customers', 10, count(*) FROM dim_customers
    UNION ALL SELECT 'gold', 'dim_products', 11, count(*) FROM dim_products
    UNION ALL SELECT 'gold', 'fact_sales', 9, count(*) FROM fact_sales
    UNION ALL SELECT 'gold', 'report_customers', 15, count(*) FROM report_customers
    UNION ALL SELECT 'gold', 'report_products', 16, count(*) FROM report_products
) AS sizes (layer, table_name, column_count, row_count)
