-- uses: mart_tables
SELECT f.order_id, cu.customer_key, cu.first_name, cu.last_name, cu.gender, cu.marital_status, cu.birth_date,
       p.product_key, p.product_name, p.product_line, c.category, c.subcategory, c.maintenance_flag,
       o.full_date AS order_date, o.year AS order_year, o.quarter AS order_quarter,
       o.month_name AS order_month, o.day_name AS order_day_name,
       s.full_date AS ship_date, d.full_date AS due_date, l.country, l.region,
       f.quantity, f.sales_amount, f.unit_price, f.unit_cost,
       CAST(f.sales_amount - f.unit_cost * f.quantity AS DECIMAL(30,2)) AS gross_margin,
       f.days_to_ship, f.days_to_due
FROM fact_sales f
JOIN dim_customer cu ON cu.customer_id = f.customer_id
JOIN dim_product p ON p.product_id = f.product_id
JOIN dim_category c ON c.category_id = p.category_id
JOIN dim_time o ON o.date_id = f.order_date_id
JOIN dim_time s ON s.date_id = f.ship_date_id
JOIN dim_time d ON d.date_id = f.due_date_id
JOIN dim_location l ON l.location_id = f.location_id
