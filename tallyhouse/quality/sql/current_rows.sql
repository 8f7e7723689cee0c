SELECT * EXCLUDE (derived_end_dt) FROM derive_validity WHERE derived_end_dt IS NULL
