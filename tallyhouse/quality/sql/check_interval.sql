SELECT
    layer,
    prd_id,
    prd_key,
    v.prd_start_dt::DATE AS prd_start_dt,
    v.prd_end_dt::DATE AS prd_end_dt
FROM product_versions_by_layer AS v
WHERE v.prd_start_dt > v.prd_end_dt
