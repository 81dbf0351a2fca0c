-- uses: mart_tables
SELECT product_price_id, product_id, product_key, start_date_id, end_date_id, cost, is_current FROM fact_product_price
