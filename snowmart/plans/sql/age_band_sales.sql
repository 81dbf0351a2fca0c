-- uses: mart_tables
, aged AS (
  SELECT f.customer_id, f.sales_amount, cu.birth_date,
         year(f.sls_order_dt) - year(cu.birth_date)
           - CASE WHEN month(f.sls_order_dt) < month(cu.birth_date)
                    OR (month(f.sls_order_dt) = month(cu.birth_date) AND day(f.sls_order_dt) < day(cu.birth_date))
                  THEN 1 ELSE 0 END AS age
  FROM fact_sales_l f JOIN dim_customer cu ON cu.customer_id = f.customer_id
)
SELECT CASE WHEN birth_date IS NULL OR age < 0 OR age > 120 THEN 'unknown'
            WHEN age < 25 THEN '<25' WHEN age < 35 THEN '25-34' WHEN age < 45 THEN '35-44'
            WHEN age < 55 THEN '45-54' WHEN age < 65 THEN '55-64' ELSE '65+' END AS age_band,
       count(*) AS lines, count(DISTINCT customer_id) AS customers, CAST(sum(sales_amount) AS DECIMAL(28,2)) AS revenue
FROM aged GROUP BY 1
