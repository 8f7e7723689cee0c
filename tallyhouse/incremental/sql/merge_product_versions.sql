-- The cleaned history of the rows whose id no later delivery holds.
WITH surviving AS (
    FROM (FROM crm_prd_info UNION ALL BY NAME FROM crm_prd_delta) AS version
    WHERE NOT EXISTS (
        FROM crm_prd_delta AS later
        WHERE later.prd_id = version.prd_id
            AND (later.delivery_no > version.delivery_no OR version.delivery_no IS NULL)
    )
)
SELECT
    prd_id,
    translate(raw.prd_key[:5], '-', '_') AS cat_id,
    raw.prd_key[7:] AS prd_key,
    prd_nm,
    coalesce(raw.prd_cost, 0) AS prd_cost,
    coalesce(line.name, 'n/a') AS prd_line,
    raw.prd_start_dt::DATE AS prd_start_dt,
    first(raw.prd_start_dt::DATE - 1) OVER (
        PARTITION BY raw.prd_key
        ORDER BY raw.prd_start_dt NULLS FIRST, prd_id NULLS FIRST, prd_nm NULLS FIRST,
            raw.prd_cost NULLS FIRST, raw.prd_line NULLS FIRST
        ROWS BETWEEN 1 FOLLOWING AND 1 FOLLOWING
    ) AS prd_end_dt
FROM surviving AS raw
LEFT JOIN (
    VALUES ('M', 'Mountain'), ('R', 'Road'), ('S', 'Other Sales'), ('T', 'Touring')
) AS line (code, name) ON line.code = upper(trim(raw.prd_line, ' '))
