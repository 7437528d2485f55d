-- The first document of each (order, normalized status), by landing time then file key.
WITH d AS (
  SELECT "order".M.id.S AS order_id, upper(trim(status.S)) AS status, file_key, landed_at,
         row_number() OVER (PARTITION BY "order".M.id.S, upper(trim(status.S)) ORDER BY landed_at, file_key) AS rn
  FROM order_docs WHERE "order".M.id.S IS NOT NULL)
SELECT order_id, status, file_key, landed_at FROM d WHERE rn = 1
