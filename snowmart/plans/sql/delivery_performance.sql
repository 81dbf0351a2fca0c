-- uses: mart_tables
SELECT c.category, l.region, t.year,
       count(DISTINCT f.order_id) AS total_orders,
       CAST(sum(f.days_to_ship) // count(f.days_to_ship) AS INTEGER) AS avg_days_to_ship,
       CAST(sum(f.days_to_due) // count(f.days_to_due) AS INTEGER) AS avg_days_to_due,
       CAST(((20000 * count(*) FILTER (WHERE f.days_to_ship <= f.days_to_due) + count(*)) // (2 * count(*))) * 0.01 AS DECIMAL(5,2)) AS on_time_pct
FROM fact_sales f
JOIN dim_product p ON p.product_id = f.product_id
JOIN dim_category c ON c.category_id = p.category_id
JOIN dim_time t ON t.date_id = f.order_date_id
JOIN dim_location l ON l.location_id = f.location_id
GROUP BY c.category, l.region, t.year
ORDER BY t.year, c.category, l.region
