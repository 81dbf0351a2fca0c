-- uses: mart_tables
, chosen AS (
  SELECT f.*, year(f.sls_order_dt) = 2024 AS is_now
  FROM fact_sales_l f JOIN dim_location l USING (location_id)
  WHERE l.region = 'Europe' AND quarter(f.sls_order_dt) = 4 AND year(f.sls_order_dt) IN (2023, 2024)
)
SELECT p.product_key, p.product_name, c.category,
       CAST(coalesce(sum(sales_amount) FILTER (WHERE is_now), 0) AS DECIMAL(28,2)) AS revenue,
       CAST(coalesce(sum(quantity) FILTER (WHERE is_now), 0) AS BIGINT) AS units,
       count(DISTINCT order_id) FILTER (WHERE is_now) AS orders,
       CAST(coalesce(sum(sales_amount) FILTER (WHERE NOT is_now), 0) AS DECIMAL(28,2)) AS prior_revenue,
       CAST(coalesce(sum(quantity) FILTER (WHERE NOT is_now), 0) AS BIGINT) AS prior_units,
       count(DISTINCT order_id) FILTER (WHERE NOT is_now) AS prior_orders
FROM chosen JOIN dim_product p USING (product_id) JOIN dim_category c USING (category_id)
GROUP BY p.product_key, p.product_name, c.category
