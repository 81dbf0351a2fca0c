-- uses: mart_tables
SELECT CASE grouping(l.region, l.country) WHEN 0 THEN 'country' WHEN 1 THEN 'region' ELSE 'total' END AS level,
       l.region, l.country, CAST(sum(f.sales_amount) AS DECIMAL(28,2)) AS revenue, count(*) AS lines,
       count(DISTINCT f.order_id) AS orders
FROM fact_sales f JOIN dim_location l ON l.location_id = f.location_id
GROUP BY ROLLUP (l.region, l.country)
