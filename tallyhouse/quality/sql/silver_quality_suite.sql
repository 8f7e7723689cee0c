SELECT *, violations = 0 AS passed
FROM (
    VALUES
        ('check_primary_key', (SELECT count(*) FROM check_primary_key)),
        ('check_whitespace', (SELECT count(*) FROM check_whitespace)),
        ('check_non_negative', (SELECT count(*) FROM check_non_negative)),
        ('check_interval', (SELECT count(*) FROM check_interval)),
        ('check_int_date', (SELECT count(*) FROM check_int_date)),
        ('check_date_order', (SELECT count(*) FROM check_date_order)),
        ('check_date_range', (SELECT count(*) FROM check_date_range)),
        ('check_amounts', (SELECT count(*) FROM check_amounts)),
        ('check_key_match', (SELECT count(*) FROM check_key_match))
) AS results (check_name, violations)
