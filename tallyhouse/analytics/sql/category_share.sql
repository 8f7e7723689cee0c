-- The percentage is worked out in whole thousandths, so that halves are exact.
WITH shares AS (
    SELECT
        product_categories,
        total_revenue AS total_sales,
        (SELECT sum(total_revenue)::BIGINT FROM revenue_by_category) AS overall_sales
    FROM revenue_by_category
),
rounded AS (
    SELECT *, sign(total_sales) * sign(overall_sales) * (
        (abs(total_sales)::HUGEINT * 200000 + abs(overall_sales))
        // nullif(abs(overall_sales)::HUGEINT * 2, 0)
    )::BIGINT AS thousandths
    FROM shares
)
SELECT
    * EXCLUDE (thousandths),
    concat(rtrim(rtrim((thousandths * 0.001)::TEXT, '0'), '.'), '%') AS percentage_of_total
FROM rounded
ORDER BY total_sales DESC NULLS LAST
