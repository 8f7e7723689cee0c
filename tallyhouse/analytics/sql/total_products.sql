SELECT count(*) AS total_products FROM dim_products
