SELECT prd_key, CAST(row_number() OVER (ORDER BY prd_key) AS INTEGER) AS surrogate_id
FROM (SELECT DISTINCT prd_key FROM product_versions)
