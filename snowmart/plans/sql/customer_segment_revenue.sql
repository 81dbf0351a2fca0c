-- uses: mart_tables
SELECT cu.gender, cu.marital_status, l.region, count(DISTINCT f.customer_id) AS customers,
       count(DISTINCT f.order_id) AS orders, CAST(sum(f.sales_amount) AS DECIMAL(28,2)) AS revenue,
       CAST(sum(f.sales_amount) AS DOUBLE) / count(*) AS avg_line_amount
FROM fact_sales f JOIN dim_customer cu ON cu.customer_id = f.customer_id
JOIN dim_location l ON l.location_id = f.location_id
GROUP BY 1, 2, 3
