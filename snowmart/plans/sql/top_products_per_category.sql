-- uses: mart_tables
SELECT category, CAST(rank AS INTEGER) AS rank, product_key, revenue, units FROM (
  SELECT c.category, p.product_key, CAST(sum(f.sales_amount) AS DECIMAL(28,2)) AS revenue,
         CAST(sum(f.quantity) AS BIGINT) AS units,
         row_number() OVER (PARTITION BY c.category ORDER BY sum(f.sales_amount) DESC, p.product_key) AS rank
  FROM fact_sales f JOIN dim_product p ON p.product_id = f.product_id
  JOIN dim_category c ON c.category_id = p.category_id
  GROUP BY c.category, p.product_key
) WHERE rank <= 10
