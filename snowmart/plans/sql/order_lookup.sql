-- uses: mart_tables
SELECT f.order_id, cu.customer_key, p.product_key, o.full_date AS order_date, f.quantity, f.sales_amount, f.unit_cost
FROM fact_sales f
JOIN dim_customer cu ON cu.customer_id = f.customer_id
JOIN dim_product p ON p.product_id = f.product_id
JOIN dim_time o ON o.date_id = f.order_date_id
WHERE f.order_id IN ('SO0000000001', 'SO0000000002', 'SO0000000002', 'SO9999999999')
