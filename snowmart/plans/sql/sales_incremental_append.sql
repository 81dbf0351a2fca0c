-- uses: mart_tables
SELECT order_id, customer_id, product_id, order_date_id, ship_date_id, due_date_id, location_id, quantity,
       sales_amount, unit_price, unit_cost, days_to_ship, days_to_due, loaded_at
FROM fact_sales_l
