-- uses: mart_tables
SELECT product_id, product_key, product_name, product_line, category_id FROM dim_product
