SELECT country FROM dim_customers GROUP BY ALL ORDER BY ALL NULLS FIRST
