-- uses: mart_tables
, extracts AS (
  SELECT cid, extract_date, coalesce(s.region, 'Unknown') AS region,
         CASE WHEN s.sp IS NOT NULL THEN s.country ELSE coalesce(trim(cntry, ' '), '') END AS country
  FROM (SELECT DISTINCT * FROM erp_location_extracts
        QUALIFY rank() OVER (PARTITION BY cid, extract_date ORDER BY loc_id DESC) = 1) e
  LEFT JOIN country_spellings s ON s.sp = lower(trim(e.cntry, ' '))
),
periods AS (
  SELECT cid, region, lag(extract_date) OVER w IS NULL AS is_first, extract_date AS since,
         lead(extract_date) OVER w AS until
  FROM extracts WINDOW w AS (PARTITION BY cid ORDER BY extract_date)
),
placed AS (
  SELECT year(f.sls_order_dt) AS y, f.sales_amount, coalesce(a.region, 'Unknown') AS at_order,
         coalesce(c.region, 'Unknown') AS now
  FROM fact_sales_l f
  LEFT JOIN periods a ON a.cid = f.sls_cust_key AND (a.is_first OR a.since <= f.sls_order_dt)
       AND (a.until IS NULL OR f.sls_order_dt < a.until)
  LEFT JOIN periods c ON c.cid = f.sls_cust_key AND c.until IS NULL
)
SELECT region, CAST(y AS INTEGER) AS order_year, CAST(sum(at_order) AS DECIMAL(28,2)) AS revenue_at_order,
       CAST(sum(now) AS DECIMAL(28,2)) AS revenue_current
FROM (SELECT at_order AS region, y, sales_amount AS at_order, 0 AS now FROM placed
      UNION ALL SELECT now, y, 0, sales_amount FROM placed)
GROUP BY region, y
