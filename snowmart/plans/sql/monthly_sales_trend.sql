-- uses: mart_tables
, m AS (
  SELECT CAST(order_date_id // 10000 AS INTEGER) AS year, CAST(order_date_id // 100 % 100 AS INTEGER) AS month,
         CAST(sum(sales_amount) AS DECIMAL(28,2)) AS revenue, count(DISTINCT order_id) AS orders
  FROM fact_sales GROUP BY 1, 2
)
SELECT m.year, m.month, m.revenue, m.orders,
       CAST(sum(m.revenue) OVER (PARTITION BY m.year ORDER BY m.month) AS DECIMAL(38,2)) AS ytd_revenue,
       p.revenue AS prior_year_revenue,
       CASE WHEN p.revenue IS NOT NULL AND p.revenue <> 0
            THEN CAST(round((m.revenue - p.revenue) * 100 / p.revenue, 2) AS DECIMAL(12,2)) END AS yoy_pct
FROM m LEFT JOIN m p ON p.year = m.year - 1 AND p.month = m.month
