SELECT prd_key, prd_id, prd_start_dt, versions FROM (
  SELECT prd_key, prd_id, prd_start_dt, count(*) OVER (PARTITION BY prd_key) AS versions,
         row_number() OVER (PARTITION BY prd_key ORDER BY prd_start_dt DESC, prd_id DESC) AS rn
  FROM product_versions
) WHERE rn = 1
