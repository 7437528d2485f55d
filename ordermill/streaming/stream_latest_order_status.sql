-- Each order's normalized status of its latest document (null kept), its landing time and document count.
WITH d AS (
  SELECT "order".M.id.S AS order_id, upper(trim(status.S)) AS status, landed_at, file_key,
         row_number() OVER (PARTITION BY "order".M.id.S ORDER BY landed_at DESC, file_key DESC) AS rn,
         count(*) OVER (PARTITION BY "order".M.id.S) AS n_docs
  FROM order_docs WHERE "order".M.id.S IS NOT NULL)
SELECT order_id, status, landed_at AS last_landed_at, n_docs FROM d WHERE rn = 1
