-- uses: mart_tables
, orphans AS (
  SELECT 'dim_product.category_id' AS fk_name, CAST(category_id AS BIGINT) AS value, count(*) AS rows FROM dim_product WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM dim_category) GROUP BY category_id
  UNION ALL SELECT 'fact_product_price.product_id' AS fk_name, CAST(product_id AS BIGINT) AS value, count(*) AS rows FROM fact_product_price WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM dim_product) GROUP BY product_id
  UNION ALL SELECT 'fact_product_price.start_date_id' AS fk_name, CAST(start_date_id AS BIGINT) AS value, count(*) AS rows FROM fact_product_price WHERE start_date_id IS NOT NULL AND start_date_id NOT IN (SELECT date_id FROM dim_time) GROUP BY start_date_id
  UNION ALL SELECT 'fact_product_price.end_date_id' AS fk_name, CAST(end_date_id AS BIGINT) AS value, count(*) AS rows FROM fact_product_price WHERE end_date_id IS NOT NULL AND end_date_id NOT IN (SELECT date_id FROM dim_time) GROUP BY end_date_id
  UNION ALL SELECT 'fact_sales.customer_id' AS fk_name, CAST(customer_id AS BIGINT) AS value, count(*) AS rows FROM fact_sales WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dim_customer) GROUP BY customer_id
  UNION ALL SELECT 'fact_sales.product_id' AS fk_name, CAST(product_id AS BIGINT) AS value, count(*) AS rows FROM fact_sales WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM dim_product) GROUP BY product_id
  UNION ALL SELECT 'fact_sales.order_date_id' AS fk_name, CAST(order_date_id AS BIGINT) AS value, count(*) AS rows FROM fact_sales WHERE order_date_id IS NOT NULL AND order_date_id NOT IN (SELECT date_id FROM dim_time) GROUP BY order_date_id
  UNION ALL SELECT 'fact_sales.ship_date_id' AS fk_name, CAST(ship_date_id AS BIGINT) AS value, count(*) AS rows FROM fact_sales WHERE ship_date_id IS NOT NULL AND ship_date_id NOT IN (SELECT date_id FROM dim_time) GROUP BY ship_date_id
  UNION ALL SELECT 'fact_sales.due_date_id' AS fk_name, CAST(due_date_id AS BIGINT) AS value, count(*) AS rows FROM fact_sales WHERE due_date_id IS NOT NULL AND due_date_id NOT IN (SELECT date_id FROM dim_time) GROUP BY due_date_id
  UNION ALL SELECT 'fact_sales.location_id' AS fk_name, CAST(location_id AS BIGINT) AS value, count(*) AS rows FROM fact_sales WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT location_id FROM dim_location) GROUP BY location_id
), decl AS (
  SELECT 'FK_PRODUCT_CATEGORY' AS fk_name, 'dim_product' AS from_table, 'category_id' AS from_column, 'dim_category' AS to_table, 'category_id' AS to_column, 'dim_product.category_id' AS k
  UNION ALL SELECT 'FK_PRICE_PRODUCT' AS fk_name, 'fact_product_price' AS from_table, 'product_id' AS from_column, 'dim_product' AS to_table, 'product_id' AS to_column, 'fact_product_price.product_id' AS k
  UNION ALL SELECT 'FK_PRICE_START_DATE' AS fk_name, 'fact_product_price' AS from_table, 'start_date_id' AS from_column, 'dim_time' AS to_table, 'date_id' AS to_column, 'fact_product_price.start_date_id' AS k
  UNION ALL SELECT 'FK_PRICE_END_DATE' AS fk_name, 'fact_product_price' AS from_table, 'end_date_id' AS from_column, 'dim_time' AS to_table, 'date_id' AS to_column, 'fact_product_price.end_date_id' AS k
  UNION ALL SELECT 'FK_SALES_CUSTOMER' AS fk_name, 'fact_sales' AS from_table, 'customer_id' AS from_column, 'dim_customer' AS to_table, 'customer_id' AS to_column, 'fact_sales.customer_id' AS k
  UNION ALL SELECT 'FK_SALES_PRODUCT' AS fk_name, 'fact_sales' AS from_table, 'product_id' AS from_column, 'dim_product' AS to_table, 'product_id' AS to_column, 'fact_sales.product_id' AS k
  UNION ALL SELECT 'FK_SALES_ORDER_DATE' AS fk_name, 'fact_sales' AS from_table, 'order_date_id' AS from_column, 'dim_time' AS to_table, 'date_id' AS to_column, 'fact_sales.order_date_id' AS k
  UNION ALL SELECT 'FK_SALES_SHIP_DATE' AS fk_name, 'fact_sales' AS from_table, 'ship_date_id' AS from_column, 'dim_time' AS to_table, 'date_id' AS to_column, 'fact_sales.ship_date_id' AS k
  UNION ALL SELECT 'FK_SALES_DUE_DATE' AS fk_name, 'fact_sales' AS from_table, 'due_date_id' AS from_column, 'dim_time' AS to_table, 'date_id' AS to_column, 'fact_sales.due_date_id' AS k
  UNION ALL SELECT 'FK_SALES_LOCATION' AS fk_name, 'fact_sales' AS from_table, 'location_id' AS from_column, 'dim_location' AS to_table, 'location_id' AS to_column, 'fact_sales.location_id' AS k
)
SELECT d.fk_name, d.from_table, d.from_column, d.to_table, d.to_column,
       CAST(COALESCE((SELECT sum(rows) FROM orphans o WHERE o.fk_name = d.k), 0) AS BIGINT) AS orphan_rows
FROM decl d ORDER BY d.from_table, d.fk_name
