-- uses: mart_tables
SELECT * FROM fact_sales
