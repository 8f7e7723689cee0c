SELECT
    min(birthdate) AS oldest_customer,
    (2026 - year(oldest_customer))::INT AS oldest_age,
    max(birthdate) AS youngest_customer,
    (2026 - year(youngest_customer))::INT AS youngest_age
FROM dim_customers
