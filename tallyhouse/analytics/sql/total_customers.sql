SELECT count(*) AS total_customers FROM dim_customers
