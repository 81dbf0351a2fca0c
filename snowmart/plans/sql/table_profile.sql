-- uses: mart_tables
SELECT schema_name, table_name, table_type, CAST(column_count AS INTEGER) AS column_count, row_count FROM (
  SELECT 'gold' AS schema_name, 'dim_time' AS table_name, 'Dimension' AS table_type, 10 AS column_count, (SELECT count(*) FROM dim_time) AS row_count
  UNION ALL SELECT 'gold' AS schema_name, 'dim_category' AS table_name, 'Dimension' AS table_type, 4 AS column_count, (SELECT count(*) FROM dim_category) AS row_count
  UNION ALL SELECT 'gold' AS schema_name, 'dim_customer' AS table_name, 'Dimension' AS table_type, 7 AS column_count, (SELECT count(*) FROM dim_customer) AS row_count
  UNION ALL SELECT 'gold' AS schema_name, 'dim_location' AS table_name, 'Dimension' AS table_type, 3 AS column_count, (SELECT count(*) FROM dim_location) AS row_count
  UNION ALL SELECT 'gold' AS schema_name, 'dim_product' AS table_name, 'Dimension' AS table_type, 5 AS column_count, (SELECT count(*) FROM dim_product) AS row_count
  UNION ALL SELECT 'gold' AS schema_name, 'fact_product_price' AS table_name, 'Fact' AS table_type, 6 AS column_count, (SELECT count(*) FROM fact_product_price) AS row_count
  UNION ALL SELECT 'gold' AS schema_name, 'fact_sales' AS table_name, 'Fact' AS table_type, 13 AS column_count, (SELECT count(*) FROM fact_sales) AS row_count
)
ORDER BY CASE WHEN table_name LIKE 'dim%' THEN 0 ELSE 1 END, table_name
