-- uses: mart_tables
SELECT f.order_id, c.customer_key, c.first_name, c.last_name, p.product_key, p.product_name, g.category, l.country,
       f.sls_order_dt AS order_date, f.sls_order_dt + f.days_to_ship AS ship_date, f.sls_order_dt + f.days_to_due AS due_date,
       f.quantity, f.sales_amount, f.unit_price, f.unit_cost
FROM fact_sales_l f JOIN dim_customer c USING (customer_id) JOIN dim_product p USING (product_id)
JOIN dim_category g USING (category_id) JOIN dim_location l ON l.location_id = f.location_id
