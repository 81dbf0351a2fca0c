-- uses: mart_tables
SELECT t.year, t.week_of_year,
       (SELECT min(t2.full_date) FROM dim_time t2 WHERE t2.year = t.year AND t2.week_of_year = t.week_of_year) AS first_day,
       count(*) AS lines, CAST(sum(f.sales_amount) AS DECIMAL(28,2)) AS revenue
FROM fact_sales f JOIN dim_time t ON t.date_id = f.order_date_id
GROUP BY t.year, t.week_of_year
