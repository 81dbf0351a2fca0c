-- uses: mart_tables
SELECT sls_order_dt AS order_date,
       count(*) FILTER (WHERE loaded_at < CAST(sls_order_dt + INTERVAL 31 DAY AS TIMESTAMP)) AS lines,
       count(DISTINCT order_id) FILTER (WHERE loaded_at < CAST(sls_order_dt + INTERVAL 31 DAY AS TIMESTAMP)) AS orders,
       CAST(sum(sales_amount) FILTER (WHERE loaded_at < CAST(sls_order_dt + INTERVAL 31 DAY AS TIMESTAMP)) AS DECIMAL(28,2)) AS revenue,
       CAST(sum(quantity) FILTER (WHERE loaded_at < CAST(sls_order_dt + INTERVAL 31 DAY AS TIMESTAMP)) AS BIGINT) AS units,
       count(*) FILTER (WHERE loaded_at >= CAST(sls_order_dt + INTERVAL 31 DAY AS TIMESTAMP)) AS dropped_late
FROM fact_sales_l
GROUP BY sls_order_dt
HAVING count(*) FILTER (WHERE loaded_at < CAST(sls_order_dt + INTERVAL 31 DAY AS TIMESTAMP)) > 0
