-- uses: mart_tables
SELECT *, null_count = 0 AS ok FROM (
  SELECT 'dim_time' AS table_name, 'date_id' AS column_name, count(*) FILTER (WHERE date_id IS NULL) AS null_count FROM dim_time
  UNION ALL SELECT 'dim_time' AS table_name, 'full_date' AS column_name, count(*) FILTER (WHERE full_date IS NULL) AS null_count FROM dim_time
  UNION ALL SELECT 'dim_time' AS table_name, 'day' AS column_name, count(*) FILTER (WHERE day IS NULL) AS null_count FROM dim_time
  UNION ALL SELECT 'dim_time' AS table_name, 'month' AS column_name, count(*) FILTER (WHERE month IS NULL) AS null_count FROM dim_time
  UNION ALL SELECT 'dim_time' AS table_name, 'year' AS column_name, count(*) FILTER (WHERE year IS NULL) AS null_count FROM dim_time
  UNION ALL SELECT 'dim_time' AS table_name, 'quarter' AS column_name, count(*) FILTER (WHERE quarter IS NULL) AS null_count FROM dim_time
  UNION ALL SELECT 'dim_time' AS table_name, 'day_of_week' AS column_name, count(*) FILTER (WHERE day_of_week IS NULL) AS null_count FROM dim_time
  UNION ALL SELECT 'dim_time' AS table_name, 'day_name' AS column_name, count(*) FILTER (WHERE day_name IS NULL) AS null_count FROM dim_time
  UNION ALL SELECT 'dim_time' AS table_name, 'month_name' AS column_name, count(*) FILTER (WHERE month_name IS NULL) AS null_count FROM dim_time
  UNION ALL SELECT 'dim_time' AS table_name, 'week_of_year' AS column_name, count(*) FILTER (WHERE week_of_year IS NULL) AS null_count FROM dim_time
  UNION ALL SELECT 'dim_category' AS table_name, 'category_id' AS column_name, count(*) FILTER (WHERE category_id IS NULL) AS null_count FROM dim_category
  UNION ALL SELECT 'dim_category' AS table_name, 'category' AS column_name, count(*) FILTER (WHERE category IS NULL) AS null_count FROM dim_category
  UNION ALL SELECT 'dim_category' AS table_name, 'subcategory' AS column_name, count(*) FILTER (WHERE subcategory IS NULL) AS null_count FROM dim_category
  UNION ALL SELECT 'dim_category' AS table_name, 'maintenance_flag' AS column_name, count(*) FILTER (WHERE maintenance_flag IS NULL) AS null_count FROM dim_category
  UNION ALL SELECT 'dim_customer' AS table_name, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS null_count FROM dim_customer
  UNION ALL SELECT 'dim_customer' AS table_name, 'customer_key' AS column_name, count(*) FILTER (WHERE customer_key IS NULL) AS null_count FROM dim_customer
  UNION ALL SELECT 'dim_location' AS table_name, 'location_id' AS column_name, count(*) FILTER (WHERE location_id IS NULL) AS null_count FROM dim_location
  UNION ALL SELECT 'dim_location' AS table_name, 'country' AS column_name, count(*) FILTER (WHERE country IS NULL) AS null_count FROM dim_location
  UNION ALL SELECT 'dim_location' AS table_name, 'region' AS column_name, count(*) FILTER (WHERE region IS NULL) AS null_count FROM dim_location
  UNION ALL SELECT 'dim_product' AS table_name, 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL) AS null_count FROM dim_product
  UNION ALL SELECT 'dim_product' AS table_name, 'product_key' AS column_name, count(*) FILTER (WHERE product_key IS NULL) AS null_count FROM dim_product
  UNION ALL SELECT 'dim_product' AS table_name, 'product_name' AS column_name, count(*) FILTER (WHERE product_name IS NULL) AS null_count FROM dim_product
  UNION ALL SELECT 'dim_product' AS table_name, 'category_id' AS column_name, count(*) FILTER (WHERE category_id IS NULL) AS null_count FROM dim_product
  UNION ALL SELECT 'fact_product_price' AS table_name, 'product_price_id' AS column_name, count(*) FILTER (WHERE product_price_id IS NULL) AS null_count FROM fact_product_price
  UNION ALL SELECT 'fact_product_price' AS table_name, 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL) AS null_count FROM fact_product_price
  UNION ALL SELECT 'fact_product_price' AS table_name, 'start_date_id' AS column_name, count(*) FILTER (WHERE start_date_id IS NULL) AS null_count FROM fact_product_price
  UNION ALL SELECT 'fact_product_price' AS table_name, 'is_current' AS column_name, count(*) FILTER (WHERE is_current IS NULL) AS null_count FROM fact_product_price
  UNION ALL SELECT 'fact_sales' AS table_name, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS null_count FROM fact_sales
  UNION ALL SELECT 'fact_sales' AS table_name, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS null_count FROM fact_sales
  UNION ALL SELECT 'fact_sales' AS table_name, 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL) AS null_count FROM fact_sales
  UNION ALL SELECT 'fact_sales' AS table_name, 'order_date_id' AS column_name, count(*) FILTER (WHERE order_date_id IS NULL) AS null_count FROM fact_sales
  UNION ALL SELECT 'fact_sales' AS table_name, 'ship_date_id' AS column_name, count(*) FILTER (WHERE ship_date_id IS NULL) AS null_count FROM fact_sales
  UNION ALL SELECT 'fact_sales' AS table_name, 'due_date_id' AS column_name, count(*) FILTER (WHERE due_date_id IS NULL) AS null_count FROM fact_sales
  UNION ALL SELECT 'fact_sales' AS table_name, 'location_id' AS column_name, count(*) FILTER (WHERE location_id IS NULL) AS null_count FROM fact_sales
  UNION ALL SELECT 'fact_sales' AS table_name, 'quantity' AS column_name, count(*) FILTER (WHERE quantity IS NULL) AS null_count FROM fact_sales
  UNION ALL SELECT 'fact_sales' AS table_name, 'sales_amount' AS column_name, count(*) FILTER (WHERE sales_amount IS NULL) AS null_count FROM fact_sales
  UNION ALL SELECT 'fact_sales' AS table_name, 'unit_price' AS column_name, count(*) FILTER (WHERE unit_price IS NULL) AS null_count FROM fact_sales
)
