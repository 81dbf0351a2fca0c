-- uses: mart_tables
SELECT p.product_key, p.product_name, p.product_line, c.category, c.subcategory,
       pp.cost, pp.is_current, s.full_date AS price_start_date, e.full_date AS price_end_date
FROM fact_product_price pp
JOIN dim_product p ON p.product_id = pp.product_id
JOIN dim_category c ON c.category_id = p.category_id
JOIN dim_time s ON s.date_id = pp.start_date_id
LEFT JOIN dim_time e ON e.date_id = pp.end_date_id
