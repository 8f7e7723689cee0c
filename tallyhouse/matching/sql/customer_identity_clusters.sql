-- Every id with all ids that it can reach. The sharp s is spelt out as full upper-casing does.
WITH RECURSIVE records AS (
    SELECT
        customer_id,
        birthdate,
        nullif(upper(replace(rtrim(COLUMNS('number|name'), ' '), 'ß', 'ss')), '')
    FROM dim_customers
),
links (id, neighbour) AS (
    SELECT a.customer_id, b.customer_id FROM records AS a JOIN records AS b USING (customer_number)
    UNION
    SELECT a.customer_id, b.customer_id
    FROM records AS a
    JOIN records AS b USING (first_name, last_name, birthdate)
),
reachable (customer_id, id) AS (
    SELECT customer_id, customer_id FROM records
    UNION
    SELECT customer_id, neighbour FROM reachable JOIN links USING (id)
)
SELECT customer_id, min(id) AS cluster_id, count(DISTINCT id) AS cluster_size
FROM reachable
GROUP BY ALL
