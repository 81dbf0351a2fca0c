-- uses: mart_tables
SELECT category, subcategory, revenue, cost, CAST(revenue - cost AS DECIMAL(38,2)) AS margin,
       CASE WHEN revenue <> 0 THEN CAST(round((revenue - cost) * 100 / revenue, 2) AS DECIMAL(12,2)) END AS margin_pct
FROM (
  SELECT c.category, c.subcategory, CAST(sum(f.sales_amount) AS DECIMAL(28,2)) AS revenue,
         CAST(sum(f.unit_cost * f.quantity) AS DECIMAL(38,2)) AS cost
  FROM fact_sales f JOIN dim_product p ON p.product_id = f.product_id
  JOIN dim_category c ON c.category_id = p.category_id
  WHERE f.unit_cost IS NOT NULL
  GROUP BY 1, 2
)
