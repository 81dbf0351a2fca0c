SELECT prd_id, prd_key, prd_nm,
       CASE WHEN regexp_full_match(trim(prd_cost, ' '), '[0-9]+(\.[0-9]{1,2})?')
            THEN TRY_CAST(trim(prd_cost, ' ') AS DECIMAL(18,2)) END AS cost,
       prd_line, prd_start_dt, prd_end_dt,
       prd_cost IS NULL OR regexp_full_match(trim(prd_cost, ' '), '[0-9]+(\.[0-9]{1,2})?') AS valid,
       CASE WHEN NOT (prd_cost IS NULL OR regexp_full_match(trim(prd_cost, ' '), '[0-9]+(\.[0-9]{1,2})?'))
            THEN prd_cost END AS bad_cost
FROM product_versions
