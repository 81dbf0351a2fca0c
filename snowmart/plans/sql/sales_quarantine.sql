-- uses: mart_tables
SELECT * FROM sales_quarantine
