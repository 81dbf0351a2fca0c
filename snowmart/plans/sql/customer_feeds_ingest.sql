-- uses: mart_tables
SELECT s.cst_id, s.cst_key, s.cst_firstname, s.cst_lastname, s.cst_marital_status, s.cst_gndr,
       s.cst_create_date, s.batch_id, s.cst_id = w.cst_id AS wins, s.repeats
FROM (
  SELECT cst_id, any_value(cst_key) AS cst_key, any_value(cst_firstname) AS cst_firstname,
         any_value(cst_lastname) AS cst_lastname, any_value(cst_marital_status) AS cst_marital_status,
         any_value(cst_gndr) AS cst_gndr, any_value(cst_create_date) AS cst_create_date,
         any_value(batch_id) AS batch_id, count(*) AS repeats
  FROM crm_customers GROUP BY cst_id
) s JOIN crm_win w ON w.cst_key = s.cst_key
