-- uses: mart_tables
SELECT customer_key, first_name, last_name, gender, marital_status, birth_date
FROM dim_customer
WHERE customer_key IN ('CU000000001', 'CU000000002', 'CU000000002', 'CU999999999')
