-- uses: mart_tables
SELECT * FROM (
  SELECT 'dim_category' AS table_name, 'maintenance_flag' AS column_name, maintenance_flag AS value, count(*) AS rows FROM dim_category WHERE maintenance_flag NOT IN ('Yes', 'No') OR maintenance_flag IS NULL GROUP BY maintenance_flag
  UNION ALL SELECT 'dim_customer' AS table_name, 'gender' AS column_name, gender AS value, count(*) AS rows FROM dim_customer WHERE gender NOT IN ('Male', 'Female', 'Unknown') OR gender IS NULL GROUP BY gender
  UNION ALL SELECT 'dim_customer' AS table_name, 'marital_status' AS column_name, marital_status AS value, count(*) AS rows FROM dim_customer WHERE marital_status NOT IN ('Single', 'Married') GROUP BY marital_status
  UNION ALL SELECT 'dim_location' AS table_name, 'region' AS column_name, region AS value, count(*) AS rows FROM dim_location WHERE region NOT IN ('North America', 'Europe', 'Pacific') OR region IS NULL GROUP BY region
  UNION ALL SELECT 'dim_product' AS table_name, 'product_line' AS column_name, product_line AS value, count(*) AS rows FROM dim_product WHERE product_line NOT IN ('R', 'M', 'S', 'T') GROUP BY product_line
)
