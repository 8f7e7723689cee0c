SELECT country, count(*) AS total_customers FROM dim_customers GROUP BY ALL
