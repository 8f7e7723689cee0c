-- Every product version, ending the day before its successor starts.
WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY prd_key
        ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST, prd_nm NULLS FIRST,
            prd_cost NULLS FIRST, prd_line NULLS FIRST
    ) AS version_no
    FROM crm_prd_info
)
SELECT
    own.prd_id,
    translate(own.prd_key[:5], '-', '_') AS cat_id,
    own.prd_key[7:] AS prd_key,
    own.prd_nm,
    coalesce(own.prd_cost, 0) AS prd_cost,
    coalesce(line.name, 'n/a') AS prd_line,
    own.prd_start_dt::DATE AS prd_start_dt,
    successor.prd_start_dt::DATE - 1 AS prd_end_dt,
    TIMESTAMP '2026-02-01 12:00:00' AS dwh_create_date
FROM numbered AS own
LEFT JOIN numbered AS successor
    ON successor.prd_key IS NOT DISTINCT FROM own.prd_key
    AND successor.version_no = own.version_no + 1
LEFT JOIN (
    VALUES ('M', 'Mountain'), ('R', 'Road'), ('S', 'Other Sales'), ('T', 'Touring')
) AS line (code, name) ON line.code = upper(trim(own.prd_line, ' '))
