SELECT prd_id, prd_key, prd_start_dt, prd_end_dt, first(prd_start_dt::DATE - 1) OVER (
    PARTITION BY prd_key
    ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST, prd_nm NULLS FIRST,
        prd_cost NULLS FIRST, prd_line NULLS FIRST, prd_end_dt NULLS FIRST
    ROWS BETWEEN 1 FOLLOWING AND 1 FOLLOWING
) AS derived_end_dt
FROM crm_prd_info
