-- uses: mart_tables
, last_sale AS (
  SELECT product_id, max(sls_order_dt) AS last_sale_date FROM fact_sales_l GROUP BY product_id
)
SELECT p.product_key, c.category, l.last_sale_date, l.last_sale_date IS NULL AS never_sold
FROM dim_product p JOIN dim_category c ON c.category_id = p.category_id
LEFT JOIN last_sale l ON l.product_id = p.product_id
WHERE l.last_sale_date IS NULL
   OR l.last_sale_date <= (SELECT max(sls_order_dt) FROM fact_sales_l) - INTERVAL 365 DAY
