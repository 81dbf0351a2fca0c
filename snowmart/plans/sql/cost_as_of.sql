-- uses: mart_tables
SELECT order_id, sls_prd_key AS product_key, sls_order_dt AS order_date, unit_cost AS cost,
       period_start AS price_start_date
FROM fact_sales_l
