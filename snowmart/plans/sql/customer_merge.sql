-- uses: mart_tables
SELECT w.cst_key AS customer_key,
       CASE upper(trim(w.cst_gndr, ' ')) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' END AS crm_gender,
       CASE upper(trim(e.gen, ' ')) WHEN 'M' THEN 'Male' WHEN 'MALE' THEN 'Male'
                                    WHEN 'F' THEN 'Female' WHEN 'FEMALE' THEN 'Female' END AS erp_gender,
       cu.gender, e.bdate AS birth_date, e.cid IS NOT NULL AS erp_matched
FROM crm_win w
LEFT JOIN erp_customers e ON e.cid = w.cst_key
JOIN dim_customer cu ON cu.customer_key = w.cst_key
