-- uses: mart_tables
SELECT f.order_id, p.product_key, f.sls_order_dt AS order_date, f.unit_price, f.unit_cost,
       CAST((f.unit_cost - f.unit_price) * f.quantity AS DECIMAL(30,2)) AS loss
FROM fact_sales_l f JOIN dim_product p ON p.product_id = f.product_id
WHERE f.unit_cost IS NOT NULL AND f.unit_price < f.unit_cost
