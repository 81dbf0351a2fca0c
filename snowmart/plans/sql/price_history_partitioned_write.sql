-- uses: mart_tables
SELECT is_current, count(*) AS row_count, count(DISTINCT product_id) AS products FROM fact_product_price GROUP BY is_current
