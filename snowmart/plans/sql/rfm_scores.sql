-- uses: mart_tables
, base AS (
  SELECT cu.customer_key, CAST(DATE '2025-01-01' - max(f.sls_order_dt) AS INTEGER) AS recency_days,
         count(DISTINCT f.order_id) AS frequency, CAST(sum(f.sales_amount) AS DECIMAL(28,2)) AS monetary
  FROM fact_sales_l f JOIN dim_customer cu ON cu.customer_id = f.customer_id
  GROUP BY cu.customer_key
), n AS (SELECT count(*) AS n FROM base)
SELECT customer_key, recency_days, frequency, monetary,
  CAST(1 + (5 * (row_number() OVER (ORDER BY recency_days DESC, customer_key) - 1)) // n AS INTEGER) AS r_score,
  CAST(1 + (5 * (row_number() OVER (ORDER BY frequency, customer_key) - 1)) // n AS INTEGER) AS f_score,
  CAST(1 + (5 * (row_number() OVER (ORDER BY monetary, customer_key) - 1)) // n AS INTEGER) AS m_score
FROM base, n
