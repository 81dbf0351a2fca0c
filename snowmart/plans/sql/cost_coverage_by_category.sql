-- uses: mart_tables
, firsts AS (SELECT product_id, min(start_date) AS first_start FROM price_periods GROUP BY product_id)
SELECT c.category, CAST(year(f.sls_order_dt) AS INTEGER) AS order_year, count(*) AS lines,
       count(*) FILTER (WHERE fi.first_start IS NULL OR f.sls_order_dt < fi.first_start) AS before_first_version,
       count(*) FILTER (WHERE NOT (fi.first_start IS NULL OR f.sls_order_dt < fi.first_start) AND f.unit_cost IS NULL) AS null_cost_period,
       CAST(((20000 * count(*) FILTER (WHERE f.unit_cost IS NOT NULL) + count(*)) // (2 * count(*))) * 0.01 AS DECIMAL(5,2)) AS costed_pct
FROM fact_sales_l f
JOIN dim_product p ON p.product_id = f.product_id
JOIN dim_category c ON c.category_id = p.category_id
LEFT JOIN firsts fi ON fi.product_id = f.product_id
GROUP BY 1, 2
