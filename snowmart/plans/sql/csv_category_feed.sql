SELECT id, cat, subcat,
       maintenance, CAST(NULL AS VARCHAR) AS _corrupt_record
FROM category_codes
