-- Each level extends, order by order, the sets that were frequent at the level before.
WITH needed AS (
    SELECT greatest(10, (count(DISTINCT order_number) + 9999) // 10000) FROM order_contents
),
twos AS (
    SELECT order_number, [a.product, b.product] AS members
    FROM order_contents AS a
    JOIN order_contents AS b USING (order_number)
    WHERE b.product > a.product
    QUALIFY count(*) OVER (PARTITION BY a.product, b.product) >= (FROM needed)
),
threes AS (
    SELECT order_number, twos.members || [product] AS members
    FROM twos
    JOIN order_contents USING (order_number)
    WHERE product > twos.members[-1]
    QUALIFY count(*) OVER (PARTITION BY twos.members, product) >= (FROM needed)
),
fours AS (
    SELECT order_number, threes.members || [product] AS members
    FROM threes
    JOIN order_contents USING (order_number)
    WHERE product > threes.members[-1]
    QUALIFY count(*) OVER (PARTITION BY threes.members, product) >= (FROM needed)
)
SELECT
    members[1] AS product_1,
    members[2] AS product_2,
    members[3] AS product_3,
    members[4] AS product_4,
    len(members)::INT AS set_size,
    count(*) AS order_count
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
GROUP BY members
