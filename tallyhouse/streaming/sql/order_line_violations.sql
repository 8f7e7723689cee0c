-- How many order lines break each rule of the quality monitor.
SELECT rule_name, coalesce(violations, 0)::BIGINT AS violations,
    (SELECT count(*) FROM crm_sales_details) AS lines_seen
FROM (
    SELECT 'bad_date', count(*)
    FROM silver_sales
    WHERE sls_order_dt IS NULL OR sls_ship_dt IS NULL OR sls_due_dt IS NULL
    UNION ALL
    SELECT 'date_order', count(*) FROM check_date_order
    UNION ALL
    SELECT 'amount_repaired', sum(row_count)
    FROM repair_amount
    WHERE clean_value IS DISTINCT FROM sls_sales
    UNION ALL
    SELECT 'price_repaired', sum(row_count)
    FROM repair_price
    WHERE clean_value IS DISTINCT FROM sls_price
    UNION ALL
    SELECT 'unknown_customer', count(*)
    FROM crm_sales_details
    ANTI JOIN crm_cust_info ON cst_id = sls_cust_id
) AS counts (rule_name, violations)
