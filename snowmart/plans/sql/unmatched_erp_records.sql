SELECT 'erp_customers' AS feed, e.cid FROM erp_customers e
WHERE NOT EXISTS (SELECT 1 FROM crm_customers c WHERE c.cst_key = e.cid)
UNION ALL
SELECT 'erp_locations', l.cid FROM erp_locations l
WHERE NOT EXISTS (SELECT 1 FROM crm_customers c WHERE c.cst_key = l.cid)
