-- uses: mart_tables
, sold AS (
  SELECT product_id, CAST(date_trunc('month', sls_order_dt) AS DATE) AS m, count(*) AS lines, sum(quantity) AS units,
         sum(sales_amount) AS revenue
  FROM fact_sales_l GROUP BY ALL
),
firsts AS (
  SELECT product_id, min(m) AS lo
  FROM (SELECT product_id, m FROM sold
        UNION ALL SELECT product_id, CAST(date_trunc('month', start_date) AS DATE) FROM price_periods)
  GROUP BY product_id
),
spans AS (SELECT product_id, lo, (SELECT max(m) FROM sold) AS hi FROM firsts),
months AS (
  SELECT product_id, CAST(g AS DATE) AS m
  FROM spans, generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 MONTH) t(g)
)
SELECT d.product_key, m.m AS snapshot_month, coalesce(s.lines, 0) AS lines, CAST(coalesce(s.units, 0) AS BIGINT) AS units,
       CAST(coalesce(s.revenue, 0) AS DECIMAL(28,2)) AS revenue, p.cost
FROM months m JOIN dim_product d USING (product_id)
LEFT JOIN sold s ON s.product_id = m.product_id AND s.m = m.m
LEFT JOIN price_periods p ON p.product_id = m.product_id AND p.start_date <= last_day(m.m)
     AND (p.end_date IS NULL OR last_day(m.m) <= p.end_date)
