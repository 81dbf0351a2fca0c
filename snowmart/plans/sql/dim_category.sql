-- uses: mart_tables
SELECT category_id, category_code, category, subcategory, maintenance_flag FROM category_key_map
