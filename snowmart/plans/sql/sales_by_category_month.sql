-- uses: mart_tables
SELECT c.category, CAST(date_trunc('month', t.full_date) AS DATE) AS order_month,
       CAST(sum(f.sales_amount) AS DECIMAL(28,2)) AS revenue, CAST(sum(f.quantity) AS BIGINT) AS units,
       count(DISTINCT f.order_id) AS orders
FROM fact_sales f
JOIN dim_time t ON t.date_id = f.order_date_id
JOIN dim_product p ON p.product_id = f.product_id
JOIN dim_category c ON c.category_id = p.category_id
GROUP BY ALL
