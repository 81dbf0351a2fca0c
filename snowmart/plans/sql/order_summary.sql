-- uses: mart_tables
SELECT f.order_id, min(cu.customer_key) AS customer_key, min(f.sls_order_dt) AS order_date, count(*) AS lines,
       CAST(sum(f.quantity) AS BIGINT) AS units, CAST(sum(f.sales_amount) AS DECIMAL(28,2)) AS amount,
       CASE WHEN count(*) FILTER (WHERE f.unit_cost IS NULL) = 0
            THEN CAST(sum(f.sales_amount - f.unit_cost * f.quantity) AS DECIMAL(38,2)) END AS margin,
       max(f.days_to_ship) AS max_days_to_ship
FROM fact_sales_l f JOIN dim_customer cu ON cu.customer_id = f.customer_id
GROUP BY f.order_id
