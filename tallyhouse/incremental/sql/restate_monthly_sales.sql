-- Each month is counted afresh after each delivery.
WITH views AS (
    SELECT
        seen.delivery_no,
        date_trunc('month', sls_order_dt)::DATE AS order_month,
        coalesce(sls_sales, 0) AS amount,
        ((line.delivery_no = seen.delivery_no) IS TRUE)::INT AS added,
        ((line.replaced_by = seen.delivery_no) IS TRUE)::INT AS removed
    FROM (SELECT DISTINCT delivery_no FROM crm_sales_delta) AS seen
    JOIN delivered_order_lines AS line
        ON (seen.delivery_no BETWEEN line.delivery_no AND line.replaced_by) IS NOT FALSE
)
SELECT
    delivery_no,
    order_month,
    sum(removed)::BIGINT AS lines_removed,
    sum(added)::BIGINT AS lines_added,
    sum(amount * (added - removed))::BIGINT AS sales_change,
    sum(1 - removed)::BIGINT AS total_lines,
    sum(amount * (1 - removed))::BIGINT AS total_sales
FROM views
GROUP BY ALL
HAVING lines_removed + lines_added > 0
