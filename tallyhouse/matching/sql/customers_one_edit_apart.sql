-- All pairs of ids with the same birth date and country whose names differ by at most one edit.
SELECT DISTINCT a.customer_id, b.customer_id
FROM dim_customers AS a
JOIN dim_customers AS b ON a.birthdate = b.birthdate AND a.customer_id < b.customer_id
WHERE a.country = b.country AND year(a.birthdate) >= 1924 AND damerau_levenshtein(
    lower(a.first_name || ' ' || a.last_name), lower(b.first_name || ' ' || b.last_name)
) <= 1
