-- uses: mart_tables
, early AS (
  SELECT l.prd_key FROM (
    SELECT * FROM (
      SELECT *, row_number() OVER (PARTITION BY prd_key ORDER BY prd_start_dt DESC, prd_id DESC) AS rn
      FROM pv WHERE valid AND prd_start_dt < DATE '2020-01-01'
    ) WHERE rn = 1
  ) l JOIN res_all r ON r.prd_key = l.prd_key JOIN category_key_map m ON m.category_code = r.resolved_code
), numbered AS (
  SELECT p.product_key, p.product_name, p.product_line, p.category_id, e.prd_key IS NOT NULL AS early,
         row_number() OVER (PARTITION BY e.prd_key IS NOT NULL ORDER BY p.product_key) AS pos
  FROM dim_product p LEFT JOIN early e ON e.prd_key = p.product_key
)
SELECT CAST(CASE WHEN early THEN pos ELSE (SELECT count(*) FROM early) + pos END AS INTEGER) AS product_id,
       product_key, product_name, product_line, category_id
FROM numbered
