-- uses: mart_tables
SELECT 'dim_time' AS table_name, 'dimension' AS kind, (SELECT count(*) FROM dim_time) AS row_count
UNION ALL SELECT 'dim_category', 'dimension', (SELECT count(*) FROM dim_category)
UNION ALL SELECT 'dim_customer', 'dimension', (SELECT count(*) FROM dim_customer)
UNION ALL SELECT 'dim_location', 'dimension', (SELECT count(*) FROM dim_location)
UNION ALL SELECT 'dim_product', 'dimension', (SELECT count(*) FROM dim_product)
UNION ALL SELECT 'fact_product_price', 'fact', (SELECT count(*) FROM fact_product_price)
UNION ALL SELECT 'fact_sales', 'fact', (SELECT count(*) FROM fact_sales)
