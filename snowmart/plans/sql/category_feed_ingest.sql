SELECT id, cat, subcat, maintenance,
       COALESCE(regexp_full_match(id, '[A-Z]{2}_[A-Z]{2}'), false)
       AND COALESCE(trim(cat, ' ') <> '', false)
       AND COALESCE(trim(subcat, ' ') <> '', false)
       AND COALESCE(maintenance IN ('Yes', 'No'), false) AS valid
FROM category_codes
