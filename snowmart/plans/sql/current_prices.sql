-- uses: mart_tables
SELECT p.product_key, pp.cost, s.full_date AS price_start_date
FROM fact_product_price pp
JOIN dim_product p ON p.product_id = pp.product_id
JOIN dim_time s ON s.date_id = pp.start_date_id
WHERE pp.is_current
