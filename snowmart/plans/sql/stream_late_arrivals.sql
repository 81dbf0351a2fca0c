SELECT sls_ord_num, sls_prd_key, sls_cust_key, sls_order_dt, loaded_at,
       CAST(date_diff('microsecond', CAST(sls_order_dt AS TIMESTAMP), loaded_at) // 86400000000 AS INTEGER) AS lateness_days
FROM crm_sales
WHERE loaded_at >= CAST(sls_order_dt + INTERVAL 31 DAY AS TIMESTAMP)
