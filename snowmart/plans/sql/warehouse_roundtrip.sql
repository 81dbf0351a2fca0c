-- uses: mart_tables
SELECT 'dim_time' AS table_name, CAST(10 AS INTEGER) AS column_count, (SELECT count(*) FROM dim_time) AS row_count
UNION ALL SELECT 'dim_category', 4, (SELECT count(*) FROM dim_category)
UNION ALL SELECT 'dim_customer', 7, (SELECT count(*) FROM dim_customer)
UNION ALL SELECT 'dim_location', 3, (SELECT count(*) FROM dim_location)
UNION ALL SELECT 'dim_product', 5, (SELECT count(*) FROM dim_product)
UNION ALL SELECT 'fact_product_price', 6, (SELECT count(*) FROM fact_product_price)
UNION ALL SELECT 'fact_sales', 13, (SELECT count(*) FROM fact_sales)
