-- The seven mart tables (and the sales quarantine) rebuilt from the raw feeds
-- in plain SQL, as common table expressions. Each query's own .sql file adds
-- its final SELECT (or more CTEs, starting with a comma) after this prelude.
-- Surrogate keys are numbered densely in business-key order.
WITH
cal_bounds AS (
  SELECT
    make_date(year(least(DATE '2003-01-01', min_lo)), 1, 1) AS lo,
    make_date(year(greatest(DATE '2025-12-31', max_hi)), 12, 31) AS hi
  FROM (
    SELECT
      least(
        coalesce((SELECT least(min(sls_order_dt), min(sls_ship_dt), min(sls_due_dt)) FROM crm_sales), DATE '2003-01-01'),
        coalesce((SELECT min(prd_start_dt) FROM product_versions), DATE '2003-01-01')) AS min_lo,
      greatest(
        coalesce((SELECT greatest(max(sls_order_dt), max(sls_ship_dt), max(sls_due_dt)) FROM crm_sales), DATE '2025-12-31'),
        coalesce((SELECT max(prd_start_dt) FROM product_versions), DATE '2025-12-31')) AS max_hi
  )
),
dim_time AS (
  SELECT
    CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_id,
    d AS full_date,
    CAST(day(d) AS INTEGER) AS day,
    CAST(month(d) AS INTEGER) AS month,
    CAST(year(d) AS INTEGER) AS year,
    CAST(quarter(d) AS INTEGER) AS quarter,
    CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week,
    dayname(d) AS day_name,
    monthname(d) AS month_name,
    CAST((dayofyear(d) + dayofweek(date_trunc('year', d)) - 1) // 7 + 1 AS INTEGER) AS week_of_year
  FROM (
    SELECT CAST(g AS DATE) AS d
    FROM cal_bounds, generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY) t(g)
  )
),
category_key_map AS (
  SELECT CAST(row_number() OVER (ORDER BY id) AS INTEGER) AS category_id,
         id AS category_code, cat AS category, subcat AS subcategory, maintenance AS maintenance_flag
  FROM category_codes
),
dim_category AS (
  SELECT category_id, category, subcategory, maintenance_flag FROM category_key_map
),
crm_win AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY cst_key ORDER BY batch_id DESC, cst_create_date DESC, cst_id DESC) AS rn
    FROM crm_customers
  ) WHERE rn = 1
),
cust_attr AS (
  SELECT
    w.cst_key AS customer_key,
    NULLIF(trim(w.cst_firstname, ' '), '') AS first_name,
    NULLIF(trim(w.cst_lastname, ' '), '') AS last_name,
    COALESCE(
      CASE upper(trim(w.cst_gndr, ' ')) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' END,
      CASE upper(trim(e.gen, ' ')) WHEN 'M' THEN 'Male' WHEN 'MALE' THEN 'Male'
                                   WHEN 'F' THEN 'Female' WHEN 'FEMALE' THEN 'Female' END,
      'Unknown') AS gender,
    CASE upper(trim(w.cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' END AS marital_status,
    e.bdate AS birth_date
  FROM crm_win w LEFT JOIN erp_customers e ON e.cid = w.cst_key
),
dim_customer AS (
  SELECT CAST(row_number() OVER (ORDER BY customer_key) AS INTEGER) AS customer_id, *
  FROM cust_attr
),
country_spellings AS (
  SELECT sp, country, region FROM (
    SELECT lower(trim(spelling, ' ')) AS sp, country, region,
           row_number() OVER (PARTITION BY lower(trim(spelling, ' ')) ORDER BY country, region) AS rn
    FROM country_map
  ) WHERE rn = 1
),
loc_std AS (
  SELECT
    l.cid,
    l.cntry AS raw_country,
    CASE WHEN m.sp IS NOT NULL THEN m.country
         WHEN l.cntry IS NULL OR trim(l.cntry, ' ') = '' THEN 'Unknown'
         ELSE trim(l.cntry, ' ') END AS country,
    CASE WHEN m.sp IS NOT NULL THEN m.region ELSE 'Unknown' END AS region,
    m.sp IS NOT NULL AS matched
  FROM erp_locations l LEFT JOIN country_spellings m ON m.sp = lower(trim(l.cntry, ' '))
),
dim_location AS (
  SELECT CAST(row_number() OVER (ORDER BY country) AS INTEGER) AS location_id, country, region
  FROM (
    SELECT country, COALESCE(min(CASE WHEN region <> 'Unknown' THEN region END), 'Unknown') AS region
    FROM (SELECT country, region FROM loc_std UNION ALL SELECT 'Unknown', 'Unknown')
    GROUP BY country
  )
),
cust_loc AS (
  SELECT c.customer_key, c.customer_id,
         COALESCE(s.country, 'Unknown') AS country,
         CASE WHEN s.cid IS NOT NULL THEN s.region ELSE 'Unknown' END AS region,
         s.cid IS NOT NULL AS has_location_row
  FROM dim_customer c LEFT JOIN loc_std s ON s.cid = c.customer_key
),
customer_lookup AS (
  SELECT cl.customer_key, cl.customer_id, d.location_id
  FROM cust_loc cl LEFT JOIN dim_location d ON d.country = cl.country
),
pv AS (
  SELECT *,
    prd_cost IS NULL OR regexp_full_match(trim(prd_cost, ' '), '[0-9]+(\.[0-9]{1,2})?') AS valid,
    CASE WHEN regexp_full_match(trim(prd_cost, ' '), '[0-9]+(\.[0-9]{1,2})?')
         THEN TRY_CAST(trim(prd_cost, ' ') AS DECIMAL(18,2)) END AS cost
  FROM product_versions
),
res_all AS (
  SELECT k.prd_key, k.raw_code,
    CASE WHEN c.id IS NOT NULL THEN k.raw_code WHEN a.canonical_code IS NOT NULL THEN a.canonical_code END AS resolved_code,
    CASE WHEN c.id IS NOT NULL THEN 'direct' WHEN a.canonical_code IS NOT NULL THEN 'alias' ELSE 'unresolved' END AS status
  FROM (SELECT DISTINCT prd_key, replace(substr(prd_key, 1, 5), '-', '_') AS raw_code FROM product_versions) k
  LEFT JOIN category_codes c ON c.id = k.raw_code
  LEFT JOIN (SELECT a.code, a.canonical_code FROM category_alias a
             WHERE a.canonical_code IN (SELECT id FROM category_codes)) a ON a.code = k.raw_code
),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY prd_key ORDER BY prd_start_dt DESC, prd_id DESC) AS rn
    FROM pv WHERE valid
  ) WHERE rn = 1
),
dim_product AS (
  SELECT CAST(row_number() OVER (ORDER BY product_key) AS INTEGER) AS product_id, * FROM (
    SELECT l.prd_key AS product_key, trim(l.prd_nm, ' ') AS product_name,
           NULLIF(trim(l.prd_line, ' '), '') AS product_line, m.category_id
    FROM latest l
    JOIN res_all r ON r.prd_key = l.prd_key
    JOIN category_key_map m ON m.category_code = r.resolved_code
  )
),
price_periods AS (
  SELECT d.product_id, p.prd_key AS product_key, p.prd_start_dt AS start_date,
         CAST(lead(p.prd_start_dt) OVER w - INTERVAL 1 DAY AS DATE) AS end_date,
         p.cost,
         lead(p.prd_start_dt) OVER w IS NULL AS is_current
  FROM (
    SELECT * EXCLUDE (rn) FROM (
      SELECT *, row_number() OVER (PARTITION BY prd_key, prd_start_dt ORDER BY prd_id DESC) AS rn
      FROM pv WHERE valid
    ) WHERE rn = 1
  ) p
  JOIN dim_product d ON d.product_key = p.prd_key
  WINDOW w AS (PARTITION BY p.prd_key ORDER BY p.prd_start_dt)
),
fact_product_price AS (
  SELECT CAST(row_number() OVER (ORDER BY product_key, start_date) AS INTEGER) AS product_price_id,
         product_id, product_key,
         CAST(year(start_date) * 10000 + month(start_date) * 100 + day(start_date) AS INTEGER) AS start_date_id,
         CAST(year(end_date) * 10000 + month(end_date) * 100 + day(end_date) AS INTEGER) AS end_date_id,
         cost, is_current
  FROM price_periods
),
sales_v AS (
  SELECT s.*, c.customer_id, c.location_id, p.product_id, pe.cost AS unit_cost, pe.start_date AS period_start,
    list_sort(list_filter([
      CASE WHEN length(s.sls_ord_num) > 20 THEN 'order_id_too_long' END,
      CASE WHEN c.customer_id IS NULL THEN 'unknown_customer' END,
      CASE WHEN p.product_id IS NULL THEN 'unknown_product' END,
      CASE WHEN s.sls_ship_dt IS NULL THEN 'missing_ship_date' END,
      CASE WHEN s.sls_due_dt IS NULL THEN 'missing_due_date' END,
      CASE WHEN s.sls_quantity IS NULL THEN 'missing_quantity' END,
      CASE WHEN s.sls_sales IS NULL THEN 'missing_sales' END,
      CASE WHEN s.sls_price IS NULL THEN 'missing_price' END
    ], lambda x: x IS NOT NULL)) AS reasons
  FROM crm_sales s
  LEFT JOIN customer_lookup c ON c.customer_key = s.sls_cust_key
  LEFT JOIN dim_product p ON p.product_key = s.sls_prd_key
  LEFT JOIN price_periods pe ON pe.product_key = s.sls_prd_key
       AND pe.start_date <= s.sls_order_dt AND (pe.end_date IS NULL OR s.sls_order_dt <= pe.end_date)
),
fact_sales_l AS (
  SELECT
    sls_ord_num AS order_id, customer_id, product_id,
    CAST(year(sls_order_dt) * 10000 + month(sls_order_dt) * 100 + day(sls_order_dt) AS INTEGER) AS order_date_id,
    CAST(year(sls_ship_dt) * 10000 + month(sls_ship_dt) * 100 + day(sls_ship_dt) AS INTEGER) AS ship_date_id,
    CAST(year(sls_due_dt) * 10000 + month(sls_due_dt) * 100 + day(sls_due_dt) AS INTEGER) AS due_date_id,
    location_id, sls_quantity AS quantity, sls_sales AS sales_amount, sls_price AS unit_price,
    unit_cost,
    CAST(sls_ship_dt - sls_order_dt AS INTEGER) AS days_to_ship,
    CAST(sls_due_dt - sls_order_dt AS INTEGER) AS days_to_due,
    sls_order_dt, sls_prd_key, sls_cust_key, loaded_at, period_start
  FROM sales_v WHERE len(reasons) = 0
),
fact_sales AS (
  SELECT order_id, customer_id, product_id, order_date_id, ship_date_id, due_date_id, location_id,
         quantity, sales_amount, unit_price, unit_cost, days_to_ship, days_to_due
  FROM fact_sales_l
),
sales_quarantine AS (
  SELECT sls_ord_num, sls_prd_key, sls_cust_key, sls_order_dt, sls_ship_dt, sls_due_dt, sls_quantity,
         sls_sales, sls_price, loaded_at, reasons
  FROM sales_v WHERE len(reasons) > 0
)
