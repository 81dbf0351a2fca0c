SELECT 'crm_gender' AS domain, cst_gndr AS raw_value,
       CASE upper(trim(cst_gndr, ' ')) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' END AS decoded, count(*) AS rows
FROM crm_customers GROUP BY cst_gndr
UNION ALL
SELECT 'crm_marital', cst_marital_status,
       CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' END, count(*)
FROM crm_customers GROUP BY cst_marital_status
UNION ALL
SELECT 'erp_gender', gen,
       CASE upper(trim(gen, ' ')) WHEN 'M' THEN 'Male' WHEN 'MALE' THEN 'Male'
                                  WHEN 'F' THEN 'Female' WHEN 'FEMALE' THEN 'Female' END, count(*)
FROM erp_customers GROUP BY gen
