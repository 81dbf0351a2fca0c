-- uses: mart_tables
SELECT customer_key, country, region, has_location_row FROM cust_loc
