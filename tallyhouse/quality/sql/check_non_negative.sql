SELECT layer, prd_id, prd_key, prd_cost
FROM product_versions_by_layer
WHERE (prd_cost >= 0) IS NOT TRUE
