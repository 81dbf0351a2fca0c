-- uses: mart_tables
, sums AS (
  SELECT product_id, order_date_id // 10000 AS y, sum(quantity) AS q, sum(sales_amount) AS r
  FROM fact_sales GROUP BY ALL
),
pairs AS (
  SELECT coalesce(a.product_id, b.product_id) AS product_id, coalesce(a.y, b.y + 1) AS y,
         coalesce(a.q, 0) AS q1, coalesce(a.r, 0) AS r1, coalesce(b.q, 0) AS q0, coalesce(b.r, 0) AS r0,
         a.y IS NOT NULL AS now, b.y IS NOT NULL AS before
  FROM sums a FULL JOIN sums b ON a.product_id = b.product_id AND a.y = b.y + 1
)
SELECT category, CAST(y AS INTEGER) AS order_year, CAST(sum(r1 - r0) AS DECIMAL(38,2)) AS revenue_change,
       coalesce(sum(CASE WHEN q0 > 0 AND q1 > 0 THEN CAST(q1 - q0 AS DOUBLE) * CAST(r0 AS DOUBLE) / q0 END), 0) AS volume_effect,
       coalesce(sum(CASE WHEN q0 > 0 AND q1 > 0 THEN CAST(r1 AS DOUBLE) - CAST(q1 AS DOUBLE) * CAST(r0 AS DOUBLE) / q0 END), 0) AS price_effect,
       CAST(coalesce(sum(CASE WHEN q0 > 0 AND q1 > 0 THEN NULL ELSE r1 - r0 END), 0) AS DECIMAL(38,2)) AS range_effect
FROM pairs JOIN dim_product USING (product_id) JOIN dim_category USING (category_id)
GROUP BY category, y HAVING bool_or(now) AND bool_or(before)
