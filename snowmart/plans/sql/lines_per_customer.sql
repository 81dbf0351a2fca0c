-- uses: mart_tables
SELECT cu.customer_key, (SELECT count(*) FROM fact_sales f WHERE f.customer_id = cu.customer_id) AS line_count
FROM dim_customer cu
