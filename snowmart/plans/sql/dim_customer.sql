-- uses: mart_tables
SELECT customer_id, customer_key, first_name, last_name, gender, marital_status, birth_date FROM dim_customer
