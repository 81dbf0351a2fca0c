-- uses: mart_tables
, busiest AS (
  SELECT product_key FROM price_periods GROUP BY product_key ORDER BY count(*) DESC, product_key LIMIT 1
)
SELECT s.full_date AS price_start_date, e.full_date AS price_end_date, pp.cost, pp.is_current
FROM fact_product_price pp
JOIN dim_product p ON p.product_id = pp.product_id
JOIN dim_time s ON s.date_id = pp.start_date_id
LEFT JOIN dim_time e ON e.date_id = pp.end_date_id
WHERE p.product_key = (SELECT product_key FROM busiest)
ORDER BY price_start_date
