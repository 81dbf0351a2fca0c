-- uses: mart_tables
, per_batch AS (
  SELECT * FROM crm_customers WHERE batch_id <= 3
  QUALIFY row_number() OVER (PARTITION BY cst_key, batch_id ORDER BY cst_create_date DESC, cst_id DESC) = 1
), decoded AS (
  SELECT w.batch_id, w.cst_key AS customer_key,
    NULLIF(trim(w.cst_firstname, ' '), '') AS first_name, NULLIF(trim(w.cst_lastname, ' '), '') AS last_name,
    COALESCE(
      CASE upper(trim(w.cst_gndr, ' ')) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' END,
      CASE upper(trim(e.gen, ' ')) WHEN 'M' THEN 'Male' WHEN 'MALE' THEN 'Male'
                                   WHEN 'F' THEN 'Female' WHEN 'FEMALE' THEN 'Female' END,
      'Unknown') AS gender,
    CASE upper(trim(w.cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' END AS marital_status,
    e.bdate AS birth_date
  FROM per_batch w LEFT JOIN erp_customers e ON e.cid = w.cst_key
), compared AS (
  SELECT *, (first_name, last_name, gender, marital_status) IS NOT DISTINCT FROM
            lag((first_name, last_name, gender, marital_status)) OVER (PARTITION BY customer_key ORDER BY batch_id) AS same,
         min(batch_id) OVER (PARTITION BY customer_key) AS first_batch
  FROM decoded
), newest AS (
  SELECT * FROM compared QUALIFY row_number() OVER (PARTITION BY customer_key ORDER BY batch_id DESC) = 1
), since AS (
  SELECT customer_key, CAST(max(batch_id) FILTER (WHERE NOT same OR batch_id = first_batch) AS INTEGER) AS unchanged_since
  FROM compared GROUP BY customer_key
)
SELECT CAST(row_number() OVER (ORDER BY n.first_batch, customer_key) AS INTEGER) AS customer_id, customer_key, first_name, last_name,
       gender, marital_status, birth_date, s.unchanged_since
FROM newest n JOIN since s USING (customer_key)
