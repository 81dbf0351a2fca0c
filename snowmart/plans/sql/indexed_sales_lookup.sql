-- uses: mart_tables
SELECT f.order_id, f.sls_order_dt AS order_date, f.sls_cust_key AS customer_key, f.sls_prd_key AS product_key, d.country,
       f.quantity, f.sales_amount
FROM fact_sales_l f JOIN dim_location d USING (location_id)
WHERE d.country = 'Germany' AND f.sls_order_dt BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
