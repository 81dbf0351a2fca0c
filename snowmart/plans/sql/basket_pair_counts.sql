-- uses: mart_tables
, b AS (
  SELECT DISTINCT f.order_id, p.product_key FROM fact_sales f JOIN dim_product p ON p.product_id = f.product_id
), items AS (
  SELECT product_key, count(*) AS n FROM b GROUP BY product_key
)
SELECT x.product_key AS product_a, y.product_key AS product_b, count(*) AS together,
       count(*) / (SELECT count(DISTINCT order_id) FROM b) AS support,
       count(*) / any_value(ia.n) AS confidence_a_b,
       count(*) / any_value(ib.n) AS confidence_b_a
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_key < y.product_key
JOIN items ia ON ia.product_key = x.product_key
JOIN items ib ON ib.product_key = y.product_key
GROUP BY x.product_key, y.product_key
HAVING count(*) >= 20
