-- uses: mart_tables
, bought AS (
  SELECT DISTINCT f.customer_id, c.category, f.sls_order_dt AS d, false AS overall
  FROM fact_sales_l f JOIN dim_product p USING (product_id) JOIN dim_category c USING (category_id)
  UNION ALL SELECT DISTINCT customer_id, NULL, sls_order_dt, true FROM fact_sales_l
), days AS (
  SELECT CAST(g AS DATE) AS day FROM (SELECT min(d) AS lo, max(d) AS hi FROM bought),
       generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY) t(g)
), active AS (
  SELECT b.overall, b.category, b.d + CAST(o AS INTEGER) AS day, b.customer_id, min(o) AS age
  FROM bought b, range(365) r(o) GROUP BY ALL
), counted AS (
  SELECT overall, category, day, count(*) FILTER (WHERE age < 30) AS active_30,
         count(*) FILTER (WHERE age < 90) AS active_90, count(*) AS active_365
  FROM active GROUP BY ALL
)
SELECT days.day, g.category, coalesce(active_30, 0) AS active_30, coalesce(active_90, 0) AS active_90,
       coalesce(active_365, 0) AS active_365
FROM (SELECT DISTINCT overall, category FROM bought) g CROSS JOIN days
LEFT JOIN counted c ON c.day = days.day AND c.overall = g.overall AND c.category IS NOT DISTINCT FROM g.category
