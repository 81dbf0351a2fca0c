SELECT sls_ord_num, sls_prd_key, sls_order_dt, loaded_at, count(*) AS copies
FROM crm_sales
GROUP BY sls_ord_num, sls_prd_key, sls_cust_key, sls_order_dt, sls_ship_dt, sls_due_dt, sls_quantity,
         sls_sales, sls_price, loaded_at
HAVING count(*) > 1
