SELECT * FROM (
  SELECT 'crm_sales.sls_ord_num' AS feed_column, 'too_long' AS problem, count(*) AS rows, min(sls_ord_num) AS example
  FROM crm_sales WHERE length(sls_ord_num) > 20
  UNION ALL
  SELECT 'product_versions.prd_nm', 'too_long', count(*), min(prd_nm)
  FROM product_versions WHERE length(trim(prd_nm, ' ')) > 200
  UNION ALL
  SELECT 'product_versions.prd_cost', 'not_decimal', count(*), min(prd_cost)
  FROM product_versions WHERE NOT (prd_cost IS NULL OR regexp_full_match(trim(prd_cost, ' '), '[0-9]+(\.[0-9]{1,2})?'))
  UNION ALL
  SELECT 'crm_customers.cst_firstname', 'too_long', count(*), min(cst_firstname)
  FROM crm_customers WHERE length(trim(cst_firstname, ' ')) > 100
  UNION ALL
  SELECT 'crm_customers.cst_lastname', 'too_long', count(*), min(cst_lastname)
  FROM crm_customers WHERE length(trim(cst_lastname, ' ')) > 100
) WHERE rows > 0
