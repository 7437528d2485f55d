-- Product pairs together in at least twenty latest order versions.
WITH r AS (
  SELECT "order".M.id.S AS order_id, "order".M.items.L AS l,
         row_number() OVER (PARTITION BY "order".M.id.S ORDER BY landed_at DESC, file_key DESC) AS rn
  FROM order_docs WHERE "order".M.id.S IS NOT NULL),
b AS (SELECT DISTINCT order_id, u.M.reference.S AS ref
      FROM (SELECT order_id, unnest(l) AS u FROM r WHERE rn = 1) WHERE u.M.reference.S IS NOT NULL)
SELECT x.ref AS product_a, y.ref AS product_b, count(*) AS n_orders
FROM b x JOIN b y ON x.order_id = y.order_id AND x.ref < y.ref
GROUP BY 1, 2 HAVING count(*) >= 20
