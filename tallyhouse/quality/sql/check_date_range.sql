SELECT DISTINCT cid, bdate, gen
FROM erp_cust_az12
WHERE bdate NOT BETWEEN DATE '1924-01-01' AND DATE '2014-02-01'
