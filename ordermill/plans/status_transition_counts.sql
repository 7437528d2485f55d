-- Status changes between consecutive deliveries of an order, nulls skipped, runs collapsed.
WITH d AS (
  SELECT "order".M.id.S AS order_id, upper(trim(status.S)) AS status, landed_at, file_key
  FROM order_docs WHERE "order".M.id.S IS NOT NULL AND status.S IS NOT NULL),
s AS (SELECT order_id, status,
             lag(status) OVER (PARTITION BY order_id ORDER BY landed_at, file_key) AS prev
      FROM d)
SELECT prev AS from_status, status AS to_status, count(*) AS n_transitions,
       count(DISTINCT order_id) AS n_orders
FROM s WHERE prev IS NOT NULL AND prev <> status
GROUP BY 1, 2
