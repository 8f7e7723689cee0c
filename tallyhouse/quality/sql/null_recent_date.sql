SELECT
    bdate AS raw_value,
    if(bdate <= DATE '2014-02-01', bdate, NULL) AS clean_value,
    count(*) AS row_count
FROM erp_cust_az12
GROUP BY ALL
