-- uses: mart_tables
, firsts AS (
  SELECT cst_key, min(batch_id) AS first_batch FROM crm_customers GROUP BY cst_key
), ranked AS (
  SELECT cst_key, first_batch,
         row_number() OVER (PARTITION BY first_batch ORDER BY cst_key) AS pos
  FROM firsts
), offsets AS (
  SELECT first_batch, COALESCE(sum(n) OVER (ORDER BY first_batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off
  FROM (SELECT first_batch, count(*) AS n FROM firsts GROUP BY first_batch)
)
SELECT CAST(o.off + r.pos AS INTEGER) AS customer_id, c.customer_key, c.first_name, c.last_name, c.gender,
       c.marital_status, c.birth_date
FROM cust_attr c JOIN ranked r ON r.cst_key = c.customer_key JOIN offsets o ON o.first_batch = r.first_batch
