-- uses: mart_tables
, l AS (
  SELECT sls_order_dt AS o, sls_order_dt + days_to_ship AS s, sls_order_dt + days_to_due AS d, quantity, sales_amount
  FROM fact_sales_l
),
span AS (SELECT min(o) AS lo, max(greatest(o, s)) AS hi FROM l),
days AS (
  SELECT CAST(g AS DATE) AS day
  FROM span, generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY) t(g)
)
SELECT day, count(o) AS open_lines, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS open_units,
       CAST(coalesce(sum(sales_amount), 0) AS DECIMAL(28,2)) AS open_amount, count(o) FILTER (d < day) AS overdue_lines
FROM days LEFT JOIN l ON o <= day AND day < s
GROUP BY day
