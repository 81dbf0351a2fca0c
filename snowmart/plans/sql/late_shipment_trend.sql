-- uses: mart_tables
SELECT make_date(CAST(order_date_id // 10000 AS INTEGER), CAST(order_date_id // 100 % 100 AS INTEGER), 1) AS order_month,
       count(*) AS lines,
       count(*) FILTER (WHERE days_to_ship > days_to_due) AS late_lines,
       count(*) FILTER (WHERE days_to_ship IS NULL OR days_to_due IS NULL) AS unknown_lines,
       CAST(((20000 * count(*) FILTER (WHERE days_to_ship > days_to_due) + count(*)) // (2 * count(*))) * 0.01 AS DECIMAL(5,2)) AS late_pct
FROM fact_sales GROUP BY 1
