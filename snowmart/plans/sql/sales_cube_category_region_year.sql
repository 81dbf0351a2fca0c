-- uses: mart_tables
SELECT CAST(grouping(c.category, l.region, y) AS INTEGER) AS grouping_id, c.category, l.region, y AS year,
       CAST(sum(f.sales_amount) AS DECIMAL(28,2)) AS revenue, count(DISTINCT f.order_id) AS orders
FROM (SELECT *, CAST(order_date_id // 10000 AS INTEGER) AS y FROM fact_sales) f
JOIN dim_product p ON p.product_id = f.product_id
JOIN dim_category c ON c.category_id = p.category_id
JOIN dim_location l ON l.location_id = f.location_id
GROUP BY CUBE (c.category, l.region, y)
