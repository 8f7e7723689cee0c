-- The log of a silver load, without the durations.
SELECT
    'silver' AS layer,
    coalesce(name, 'total') AS table_name,
    'loaded' AS status,
    sum(before)::BIGINT AS source_rows,
    sum(after)::BIGINT AS row_count
FROM (
    SELECT table_name AS name, raw.row_count AS before, cleaned.row_count AS after
    FROM table_profile AS raw
    JOIN table_profile AS cleaned USING (table_name)
    WHERE raw.layer = 'bronze' AND cleaned.layer = 'silver'
)
GROUP BY ROLLUP (name)
