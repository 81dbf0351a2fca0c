SELECT prd_id, prd_key, prd_nm, prd_cost,
       prd_line, prd_start_dt, prd_end_dt, CAST(NULL AS VARCHAR) AS _corrupt_record
FROM product_versions
