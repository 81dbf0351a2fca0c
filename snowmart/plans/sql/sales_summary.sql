-- uses: mart_tables
SELECT c.category, t.year AS order_year, count(*) AS lines,
       CAST(sum(f.quantity) AS BIGINT) AS quantity,
       CAST(sum(f.sales_amount) AS DECIMAL(28,2)) AS sales_amount,
       CAST(sum(f.sales_amount - f.unit_cost * f.quantity) AS DECIMAL(38,2)) AS costed_margin,
       count(*) FILTER (WHERE f.unit_cost IS NULL) AS uncosted_lines
FROM fact_sales f
JOIN dim_product p ON p.product_id = f.product_id
JOIN dim_category c ON c.category_id = p.category_id
JOIN dim_time t ON t.date_id = f.order_date_id
GROUP BY c.category, t.year
