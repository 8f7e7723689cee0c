WITH records AS (
    SELECT cst_id, cst_create_date AS valid_from, delivery_no, {
        'cst_key': cst_key,
        'cst_firstname': trim(cst_firstname, ' '),
        'cst_lastname': trim(cst_lastname, ' '),
        'cst_marital_status': coalesce(
            MAP {'S': 'Single', 'M': 'Married'}[upper(trim(cst_marital_status, ' '))], 'n/a'),
        'cst_gndr': coalesce(MAP {'F': 'Female', 'M': 'Male'}[upper(trim(cst_gndr, ' '))], 'n/a')
    } AS state
    FROM (SELECT * FROM crm_cust_info UNION ALL BY NAME SELECT * FROM crm_cust_delta)
    WHERE cst_id IS NOT NULL
), daily AS (
    SELECT DISTINCT ON (cst_id, valid_from) *
    FROM records
    ORDER BY delivery_no DESC NULLS LAST, state.cst_key DESC NULLS LAST,
        state.cst_firstname DESC NULLS LAST, state.cst_lastname DESC NULLS LAST,
        state.cst_marital_status DESC, state.cst_gndr DESC
), versions AS (
    SELECT cst_id, (row_number() OVER own)::INT AS version_no, state.*, valid_from,
        lead(valid_from) OVER own - 1 AS valid_to
    FROM (
        SELECT * FROM daily
        QUALIFY state IS DISTINCT FROM
            lag(state) OVER (PARTITION BY cst_id ORDER BY valid_from NULLS FIRST)
    )
    WINDOW own AS (PARTITION BY cst_id ORDER BY valid_from NULLS FIRST)
)
SELECT versions.*, count(sls_order_dt) AS line_count,
    coalesce(sum(sls_sales), 0)::BIGINT AS total_sales
FROM versions
LEFT JOIN merge_sales_deliveries ON sls_cust_id = cst_id AND sls_order_dt IS NOT NULL
    AND (version_no = 1 OR sls_order_dt >= valid_from)
    AND (valid_to IS NULL OR sls_order_dt <= valid_to)
GROUP BY ALL
