-- ERP locations without dashes in the id, and with country codes spelt out.
SELECT
    translate(cid, '-', '') AS cid,
    coalesce(
        MAP {'DE': 'Germany', 'US': 'United States', 'USA': 'United States'}[
            upper(trim(cntry, ' '))
        ],
        nullif(trim(cntry, ' '), ''),
        'n/a'
    ) AS cntry,
    TIMESTAMP '2026-02-01 12:00:00' AS dwh_create_date
FROM erp_loc_a101
