-- First and last landing of each order in each normalized status.
SELECT "order".M.id.S AS order_id, upper(trim(status.S)) AS status,
       min(landed_at) AS first_seen_at, max(landed_at) AS last_seen_at, count(*) AS n_docs
FROM order_docs
WHERE "order".M.id.S IS NOT NULL AND status.S IS NOT NULL
GROUP BY 1, 2
