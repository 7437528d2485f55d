-- Products on at least one percent of all order lines, with exact line counts.
WITH r AS (SELECT u.M.reference.S AS ref FROM (SELECT unnest("order".M.items.L) AS u FROM order_docs)
           WHERE u.M.reference.S IS NOT NULL)
SELECT ref AS product_ref, count(*) AS est_lines FROM r GROUP BY 1
HAVING count(*) >= 0.01 * (SELECT count(*) FROM r)
