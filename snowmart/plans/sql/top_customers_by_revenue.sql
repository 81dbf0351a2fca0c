-- uses: mart_tables
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, customer_key) AS INTEGER) AS rank, customer_key, revenue, orders
FROM (
  SELECT cu.customer_key, CAST(sum(f.sales_amount) AS DECIMAL(28,2)) AS revenue, count(DISTINCT f.order_id) AS orders
  FROM fact_sales f JOIN dim_customer cu ON cu.customer_id = f.customer_id
  GROUP BY cu.customer_key
)
QUALIFY rank <= 100
