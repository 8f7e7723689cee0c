SELECT cst_gndr, gen, gender AS new_gen
FROM customers_with_demographics
GROUP BY ALL
ORDER BY ALL NULLS FIRST
