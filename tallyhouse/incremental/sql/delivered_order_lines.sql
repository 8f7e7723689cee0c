-- Every cleaned line ever delivered, with the delivery, if any, that replaced its order.
WITH lines AS (
    SELECT * EXCLUDE (dwh_create_date) FROM silver_sales
    UNION ALL BY NAME
    SELECT raw.* REPLACE (
        if(raw.sls_order_dt BETWEEN 1e7 AND 99999999,
            try_strptime(raw.sls_order_dt::TEXT, '%Y%m%d')::DATE, NULL) AS sls_order_dt,
        if(raw.sls_ship_dt BETWEEN 1e7 AND 99999999,
            try_strptime(raw.sls_ship_dt::TEXT, '%Y%m%d')::DATE, NULL) AS sls_ship_dt,
        if(raw.sls_due_dt BETWEEN 1e7 AND 99999999,
            try_strptime(raw.sls_due_dt::TEXT, '%Y%m%d')::DATE, NULL) AS sls_due_dt,
        coalesce(
            abs(raw.sls_price::BIGINT) * raw.sls_quantity,
            if(raw.sls_sales > 0, raw.sls_sales, NULL)
        ) AS sls_sales,
        if(raw.sls_price > 0, raw.sls_price, raw.sls_sales::BIGINT // nullif(raw.sls_quantity, 0))
            AS sls_price
    )
    FROM crm_sales_delta AS raw
)
SELECT *, (
    SELECT min(later.delivery_no)
    FROM crm_sales_delta AS later
    WHERE later.sls_ord_num = lines.sls_ord_num
        AND (later.delivery_no > lines.delivery_no OR lines.delivery_no IS NULL)
) AS replaced_by
FROM lines
