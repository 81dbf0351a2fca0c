-- uses: mart_tables
SELECT f.order_id, p.product_name, c.category, o.full_date AS order_date,
       cu.first_name || ' ' || cu.last_name AS customer_name, l.country, l.region,
       f.quantity, f.unit_price, f.sales_amount, f.unit_cost,
       CAST(f.sales_amount - f.unit_cost * f.quantity AS DECIMAL(30,2)) AS gross_margin
FROM fact_sales f
JOIN dim_product p ON p.product_id = f.product_id
JOIN dim_category c ON c.category_id = p.category_id
JOIN dim_customer cu ON cu.customer_id = f.customer_id
JOIN dim_time o ON o.date_id = f.order_date_id
JOIN dim_location l ON l.location_id = f.location_id
