-- Each customer with every matching ERP demographics row, and the gender that wins.
SELECT crm.*, erp.bdate, erp.gen, coalesce(nullif(crm.cst_gndr, 'n/a'), erp.gen, 'n/a') AS gender
FROM silver_customers AS crm
LEFT JOIN silver_demographics AS erp ON upper(rtrim(erp.cid, ' ')) = upper(rtrim(crm.cst_key, ' '))
