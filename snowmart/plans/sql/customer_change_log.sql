-- uses: mart_tables
, per_batch AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY cst_key, batch_id ORDER BY cst_create_date DESC, cst_id DESC) AS rn
    FROM crm_customers
  ) WHERE rn = 1
), decoded AS (
  SELECT w.batch_id, w.cst_key AS customer_key,
    NULLIF(trim(w.cst_firstname, ' '), '') AS first_name,
    NULLIF(trim(w.cst_lastname, ' '), '') AS last_name,
    COALESCE(
      CASE upper(trim(w.cst_gndr, ' ')) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' END,
      CASE upper(trim(e.gen, ' ')) WHEN 'M' THEN 'Male' WHEN 'MALE' THEN 'Male'
                                   WHEN 'F' THEN 'Female' WHEN 'FEMALE' THEN 'Female' END,
      'Unknown') AS gender,
    CASE upper(trim(w.cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' END AS marital_status,
    strftime(e.bdate, '%Y-%m-%d') AS birth_date
  FROM per_batch w LEFT JOIN erp_customers e ON e.cid = w.cst_key
), pairs AS (
  SELECT d.*, lag(batch_id) OVER w AS prev_batch,
         lag(first_name) OVER w AS p_first_name, lag(last_name) OVER w AS p_last_name,
         lag(gender) OVER w AS p_gender, lag(marital_status) OVER w AS p_marital_status,
         lag(birth_date) OVER w AS p_birth_date
  FROM decoded d
  WINDOW w AS (PARTITION BY customer_key ORDER BY batch_id)
), later AS (
  SELECT * FROM pairs WHERE batch_id <> (SELECT min(batch_id) FROM crm_customers)
)
SELECT batch_id, customer_key, '*new*' AS attribute, CAST(NULL AS VARCHAR) AS old_value, CAST(NULL AS VARCHAR) AS new_value
FROM later WHERE prev_batch IS NULL
UNION ALL SELECT batch_id, customer_key, 'first_name', p_first_name, first_name FROM later
  WHERE prev_batch IS NOT NULL AND p_first_name IS DISTINCT FROM first_name
UNION ALL SELECT batch_id, customer_key, 'last_name', p_last_name, last_name FROM later
  WHERE prev_batch IS NOT NULL AND p_last_name IS DISTINCT FROM last_name
UNION ALL SELECT batch_id, customer_key, 'gender', p_gender, gender FROM later
  WHERE prev_batch IS NOT NULL AND p_gender IS DISTINCT FROM gender
UNION ALL SELECT batch_id, customer_key, 'marital_status', p_marital_status, marital_status FROM later
  WHERE prev_batch IS NOT NULL AND p_marital_status IS DISTINCT FROM marital_status
UNION ALL SELECT batch_id, customer_key, 'birth_date', p_birth_date, birth_date FROM later
  WHERE prev_batch IS NOT NULL AND p_birth_date IS DISTINCT FROM birth_date
