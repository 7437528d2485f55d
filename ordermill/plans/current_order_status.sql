-- Latest status of every order, its document count and first folder date.
WITH d AS (
  SELECT "order".M.id.S AS order_id, upper(trim(status.S)) AS status, merchantId.S AS merchant_id,
         landed_at, file_key, folder_date
  FROM order_docs WHERE "order".M.id.S IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC, file_key DESC) AS rn,
             min(folder_date) OVER (PARTITION BY order_id) AS first_folder_date,
             count(*) OVER (PARTITION BY order_id) AS n_docs
      FROM d)
SELECT order_id, status, merchant_id, landed_at AS last_landed_at, first_folder_date, n_docs
FROM r WHERE rn = 1
