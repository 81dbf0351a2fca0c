-- uses: mart_tables
, daily AS (
  SELECT fsl.sls_order_dt AS order_date, sum(sales_amount) AS revenue FROM fact_sales_l fsl GROUP BY 1
), filled AS (
  SELECT CAST(g AS DATE) AS order_date, CAST(COALESCE(d.revenue, 0) AS DECIMAL(28,2)) AS revenue
  FROM (SELECT min(order_date) lo, max(order_date) hi FROM daily) b,
       generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY) t(g)
  LEFT JOIN daily d ON d.order_date = CAST(g AS DATE)
), stats AS (
  SELECT order_date, revenue,
         count(*) OVER w AS n,
         avg(CAST(revenue AS DOUBLE)) OVER w AS trailing_mean,
         stddev_samp(CAST(revenue AS DOUBLE)) OVER w AS trailing_std
  FROM filled
  WINDOW w AS (ORDER BY order_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT order_date, revenue, trailing_mean, trailing_std,
       (CAST(revenue AS DOUBLE) - trailing_mean) / trailing_std AS z
FROM stats
WHERE n = 28 AND trailing_std > 0 AND abs((CAST(revenue AS DOUBLE) - trailing_mean) / trailing_std) > 3
