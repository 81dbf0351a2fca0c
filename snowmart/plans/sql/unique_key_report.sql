-- uses: mart_tables
SELECT *, duplicate_values = 0 AND duplicate_rows = 0 AS ok FROM (
  SELECT 'dim_time' AS table_name, 'date_id' AS key_columns, count(*) AS duplicate_values, CAST(COALESCE(sum(n), 0) AS BIGINT) AS duplicate_rows FROM (SELECT count(*) AS n FROM dim_time GROUP BY date_id HAVING count(*) > 1)
  UNION ALL SELECT 'dim_category' AS table_name, 'category_id' AS key_columns, count(*) AS duplicate_values, CAST(COALESCE(sum(n), 0) AS BIGINT) AS duplicate_rows FROM (SELECT count(*) AS n FROM dim_category GROUP BY category_id HAVING count(*) > 1)
  UNION ALL SELECT 'dim_customer' AS table_name, 'customer_id' AS key_columns, count(*) AS duplicate_values, CAST(COALESCE(sum(n), 0) AS BIGINT) AS duplicate_rows FROM (SELECT count(*) AS n FROM dim_customer GROUP BY customer_id HAVING count(*) > 1)
  UNION ALL SELECT 'dim_location' AS table_name, 'location_id' AS key_columns, count(*) AS duplicate_values, CAST(COALESCE(sum(n), 0) AS BIGINT) AS duplicate_rows FROM (SELECT count(*) AS n FROM dim_location GROUP BY location_id HAVING count(*) > 1)
  UNION ALL SELECT 'dim_product' AS table_name, 'product_id' AS key_columns, count(*) AS duplicate_values, CAST(COALESCE(sum(n), 0) AS BIGINT) AS duplicate_rows FROM (SELECT count(*) AS n FROM dim_product GROUP BY product_id HAVING count(*) > 1)
  UNION ALL SELECT 'fact_product_price' AS table_name, 'product_price_id' AS key_columns, count(*) AS duplicate_values, CAST(COALESCE(sum(n), 0) AS BIGINT) AS duplicate_rows FROM (SELECT count(*) AS n FROM fact_product_price GROUP BY product_price_id HAVING count(*) > 1)
  UNION ALL SELECT 'dim_customer' AS table_name, 'customer_key' AS key_columns, count(*) AS duplicate_values, CAST(COALESCE(sum(n), 0) AS BIGINT) AS duplicate_rows FROM (SELECT count(*) AS n FROM dim_customer GROUP BY customer_key HAVING count(*) > 1)
  UNION ALL SELECT 'dim_location' AS table_name, 'country' AS key_columns, count(*) AS duplicate_values, CAST(COALESCE(sum(n), 0) AS BIGINT) AS duplicate_rows FROM (SELECT count(*) AS n FROM dim_location GROUP BY country HAVING count(*) > 1)
  UNION ALL SELECT 'dim_product' AS table_name, 'product_key' AS key_columns, count(*) AS duplicate_values, CAST(COALESCE(sum(n), 0) AS BIGINT) AS duplicate_rows FROM (SELECT count(*) AS n FROM dim_product GROUP BY product_key HAVING count(*) > 1)
  UNION ALL SELECT 'fact_product_price' AS table_name, 'product_id, start_date_id' AS key_columns, count(*) AS duplicate_values, CAST(COALESCE(sum(n), 0) AS BIGINT) AS duplicate_rows FROM (SELECT count(*) AS n FROM fact_product_price GROUP BY product_id, start_date_id HAVING count(*) > 1)
)
