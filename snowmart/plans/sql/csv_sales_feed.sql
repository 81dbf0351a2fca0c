SELECT sls_ord_num, sls_prd_key,
       sls_cust_key, sls_order_dt, sls_ship_dt, sls_due_dt, sls_quantity,
       sls_sales, sls_price, loaded_at, CAST(NULL AS VARCHAR) AS _corrupt_record
FROM crm_sales
