-- uses: mart_tables
, per AS (
  SELECT customer_id, year(min(sls_order_dt)) AS first_order_year, count(DISTINCT order_id) AS orders
  FROM fact_sales_l GROUP BY customer_id
)
SELECT CAST(first_order_year AS INTEGER) AS first_order_year, count(*) AS customers,
       count(*) FILTER (WHERE orders >= 2) AS repeat_customers,
       CAST(((20000 * count(*) FILTER (WHERE orders >= 2) + count(*)) // (2 * count(*))) * 0.01 AS DECIMAL(5,2)) AS repeat_pct
FROM per GROUP BY first_order_year
