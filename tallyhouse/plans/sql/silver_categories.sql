-- The category lookup with its load stamp.
SELECT *, TIMESTAMP '2026-02-01 12:00:00' AS dwh_create_date
FROM erp_px_cat_g1v2
