-- uses: mart_tables
, act AS (SELECT DISTINCT customer_id, date_trunc('month', sls_order_dt)::DATE AS m FROM fact_sales_l),
coh AS (SELECT customer_id, min(m) AS cohort_month FROM act GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM coh GROUP BY cohort_month)
SELECT c.cohort_month,
       CAST((year(a.m) - year(c.cohort_month)) * 12 + month(a.m) - month(c.cohort_month) AS INTEGER) AS months_since,
       s.cohort_size, count(*) AS active_customers
FROM act a JOIN coh c USING (customer_id) JOIN sizes s ON s.cohort_month = c.cohort_month
GROUP BY 1, 2, 3
