SELECT prd_key, prd_id, prd_start_dt AS start_date,
       CAST(lead(prd_start_dt) OVER w - INTERVAL 1 DAY AS DATE) AS end_date,
       lead(prd_start_dt) OVER w IS NULL AS is_latest
FROM (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY prd_key, prd_start_dt ORDER BY prd_id DESC) AS rn
    FROM product_versions
  ) WHERE rn = 1
)
WINDOW w AS (PARTITION BY prd_key ORDER BY prd_start_dt)
