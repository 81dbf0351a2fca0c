-- uses: mart_tables
SELECT prd_key, raw_code, resolved_code, status FROM res_all
