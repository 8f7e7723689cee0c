SELECT erp.cid AS old_cid, regexp_replace(erp.cid, '^NAS', '', 'i') AS cid, bdate, gen
FROM silver_demographics AS erp
ANTI JOIN silver_customers
    ON upper(rtrim(cst_key, ' ')) = upper(rtrim(regexp_replace(erp.cid, '^NAS', '', 'i'), ' '))
WHERE erp.cid IS NOT NULL AND NOT EXISTS (FROM silver_customers WHERE cst_key IS NULL)
