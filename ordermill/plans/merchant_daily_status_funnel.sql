-- Documents and distinct orders per folder date, merchant and normalized status.
SELECT folder_date, merchantId.S AS merchant_id, upper(trim(status.S)) AS status,
       count(*) AS n_docs, count(DISTINCT "order".M.id.S) AS n_orders
FROM order_docs GROUP BY 1, 2, 3
