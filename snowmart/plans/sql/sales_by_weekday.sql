-- uses: mart_tables
SELECT t.day_of_week, t.day_name, count(*) AS lines, count(DISTINCT f.order_id) AS orders,
       CAST(sum(f.sales_amount) AS DECIMAL(28,2)) AS revenue
FROM fact_sales f JOIN dim_time t ON t.date_id = f.order_date_id
GROUP BY t.day_of_week, t.day_name
ORDER BY t.day_of_week
