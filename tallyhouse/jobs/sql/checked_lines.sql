-- Each captured data line with its fields, and the reason if it does not fit its table.
WITH layouts (feed, types) AS (
    VALUES
        ('crm_cust_info', ['bigint', 'text', 'text', 'text', 'text', 'text', 'date']),
        ('crm_prd_info', ['bigint', 'text', 'text', 'int', 'text', 'timestamp', 'timestamp']),
        ('crm_sales_details', ['text', 'text', 'bigint', 'int', 'int', 'int', 'int', 'int', 'int']),
        ('erp_cust_az12', ['text', 'date', 'text']),
        ('erp_loc_a101', ['text', 'text']),
        ('erp_px_cat_g1v2', ['text', 'text', 'text', 'text'])
),
lines AS (
    SELECT *, string_split(regexp_replace(line_text, '\r$', ''), ',') AS fields
    FROM extract_lines
    JOIN layouts USING (feed)
    WHERE line_no <> 1 AND line_text NOT IN ('', chr(13))
),
verdicts AS (
    SELECT
        line_id,
        bool_or(type = 'text' AND length(field) > 50) AS too_long,
        bool_and(CASE type
            WHEN 'text' THEN true
            WHEN 'int' THEN field SIMILAR TO '-?\d+' AND try_cast(field AS INT) IS NOT NULL
            WHEN 'bigint' THEN field SIMILAR TO '-?\d+' AND try_cast(field AS BIGINT) IS NOT NULL
            ELSE field SIMILAR TO '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?'
                AND (type = 'timestamp' OR length(field) = 10)
                AND (try_cast(field[:10] AS DATE) >= DATE '0001-01-01') IS TRUE
        END) AS readable
    FROM (SELECT line_id, unnest(fields) AS field, unnest(types) AS type FROM lines)
    WHERE field <> ''
    GROUP BY line_id
)
SELECT lines.* EXCLUDE (types), CASE
    WHEN len(fields) <> len(types) THEN 'field_count'
    WHEN NOT readable THEN 'bad_value'
    WHEN too_long THEN 'too_long'
END AS reason
FROM lines
LEFT JOIN verdicts USING (line_id)
