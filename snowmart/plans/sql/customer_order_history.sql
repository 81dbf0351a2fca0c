-- uses: mart_tables
SELECT cu.customer_key, min(f.sls_order_dt) AS first_order_date, max(f.sls_order_dt) AS last_order_date,
       count(DISTINCT f.order_id) AS orders, count(*) AS lines, CAST(sum(f.sales_amount) AS DECIMAL(28,2)) AS revenue,
       CASE WHEN count(DISTINCT f.order_id) > 1
            THEN CAST(max(f.sls_order_dt) - min(f.sls_order_dt) AS DOUBLE) / (count(DISTINCT f.order_id) - 1) END
         AS avg_days_between_orders
FROM fact_sales_l f JOIN dim_customer cu ON cu.customer_id = f.customer_id
GROUP BY cu.customer_key
