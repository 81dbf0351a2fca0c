-- uses: mart_tables
SELECT f.order_id, o.full_date AS order_date, p.product_key, f.quantity, f.sales_amount
FROM fact_sales f
JOIN dim_customer cu ON cu.customer_id = f.customer_id
JOIN dim_product p ON p.product_id = f.product_id
JOIN dim_time o ON o.date_id = f.order_date_id
WHERE cu.customer_key = 'CU000000000'
