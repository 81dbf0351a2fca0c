-- uses: mart_tables
SELECT product_key, start_date AS change_date, old_cost, cost AS new_cost,
       CASE WHEN old_cost <> 0 THEN CAST(round((cost - old_cost) * 100 / old_cost, 2) AS DECIMAL(12,2)) END AS change_pct
FROM (
  SELECT product_key, start_date, cost,
         lag(cost) OVER (PARTITION BY product_key ORDER BY start_date) AS old_cost,
         lag(start_date) OVER (PARTITION BY product_key ORDER BY start_date) AS prev_start
  FROM price_periods
) WHERE prev_start IS NOT NULL
