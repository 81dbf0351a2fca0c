-- uses: mart_tables
SELECT CAST(order_date_id // 10000 AS INTEGER) AS order_year, count(*) AS row_count
FROM fact_sales GROUP BY 1
