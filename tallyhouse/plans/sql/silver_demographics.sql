-- ERP demographics without the id prefix and without births in the last twelve years.
SELECT
    regexp_replace(cid, '^NAS', '', 'i') AS cid,
    if(bdate <= DATE '2014-02-01', bdate, NULL) AS bdate,
    coalesce(
        MAP {'F': 'Female', 'FEMALE': 'Female', 'M': 'Male', 'MALE': 'Male'}[upper(trim(gen, ' '))],
        'n/a'
    ) AS gen,
    TIMESTAMP '2026-02-01 12:00:00' AS dwh_create_date
FROM erp_cust_az12
