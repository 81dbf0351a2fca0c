-- uses: mart_tables
SELECT 'product_versions' AS feed, count(*) AS rows_read,
       count(*) FILTER (WHERE NOT p.valid OR r.status = 'unresolved') AS rejected,
       count(*) - count(*) FILTER (WHERE NOT p.valid OR r.status = 'unresolved') - (SELECT count(*) FROM dim_product) AS collapsed,
       (SELECT count(*) FROM dim_product) AS loaded
FROM pv p JOIN res_all r ON r.prd_key = p.prd_key
UNION ALL
SELECT 'crm_customers', count(*), 0, count(*) - (SELECT count(*) FROM dim_customer), (SELECT count(*) FROM dim_customer)
FROM crm_customers
UNION ALL
SELECT 'crm_sales', count(*), (SELECT count(*) FROM sales_quarantine), 0, (SELECT count(*) FROM fact_sales)
FROM crm_sales
