-- uses: mart_tables
, feed_rows AS (
  SELECT 'feed' AS source, prd_id AS id, prd_key AS k, prd_start_dt AS s, prd_end_dt AS e FROM product_versions
), hist_rows AS (
  SELECT 'history' AS source, CAST(pp.product_price_id AS BIGINT) AS id, p.product_key AS k,
         strptime(CAST(pp.start_date_id AS VARCHAR), '%Y%m%d')::DATE AS s,
         strptime(CAST(pp.end_date_id AS VARCHAR), '%Y%m%d')::DATE AS e
  FROM fact_product_price pp JOIN dim_product p ON p.product_id = pp.product_id
), r AS (SELECT * FROM feed_rows UNION ALL SELECT * FROM hist_rows)
SELECT source, k AS prd_key, 'reversed' AS problem, count(*) AS detail FROM r WHERE e < s GROUP BY source, k
UNION ALL
SELECT source, k, 'open_count', count(*) FILTER (WHERE e IS NULL) FROM r GROUP BY source, k
  HAVING count(*) FILTER (WHERE e IS NULL) <> 1
UNION ALL
SELECT source, k, 'same_start', CAST(sum(n) AS BIGINT) FROM (SELECT source, k, s, count(*) AS n FROM r GROUP BY source, k, s HAVING count(*) > 1)
  GROUP BY source, k
UNION ALL
SELECT a.source, a.k, 'overlap', count(*)
FROM r a JOIN r b ON a.source = b.source AND a.k = b.k AND a.id < b.id
WHERE (a.e IS NULL OR a.e >= a.s) AND (b.e IS NULL OR b.e >= b.s)
  AND a.s <= COALESCE(b.e, DATE '9999-12-31') AND b.s <= COALESCE(a.e, DATE '9999-12-31')
GROUP BY a.source, a.k
