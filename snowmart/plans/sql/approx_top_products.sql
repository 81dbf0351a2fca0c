SELECT sls_prd_key, count(*) AS lines_est, count(*) / (SELECT count(*) FROM crm_sales) AS share_est
FROM crm_sales
GROUP BY sls_prd_key
HAVING count(*) >= 0.01 * (SELECT count(*) FROM crm_sales)
