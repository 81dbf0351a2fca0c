SELECT sls_ord_num, sls_prd_key, sls_quantity, sls_price, sls_sales,
       CAST(sls_quantity * sls_price AS DECIMAL(29,2)) AS expected,
       CASE WHEN sls_sales <> sls_quantity * sls_price THEN 'amount_mismatch'
            WHEN sls_quantity <= 0 THEN 'non_positive_quantity'
            ELSE 'non_positive_price' END AS issue
FROM crm_sales
WHERE sls_sales IS NOT NULL AND sls_quantity IS NOT NULL AND sls_price IS NOT NULL
  AND (sls_sales <> sls_quantity * sls_price OR sls_quantity <= 0 OR sls_price <= 0)
