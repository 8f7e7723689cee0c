SELECT
    cntry AS raw_value,
    coalesce(country, nullif(trim(cntry, ' '), ''), 'n/a') AS clean_value,
    count(*) AS row_count
FROM erp_loc_a101
LEFT JOIN (
    VALUES ('DE', 'Germany'), ('US', 'United States'), ('USA', 'United States')
) AS aliases (code, country) ON code = upper(trim(cntry, ' '))
GROUP BY ALL
