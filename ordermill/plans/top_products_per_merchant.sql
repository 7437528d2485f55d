-- Ten best-selling products per merchant by quantity over latest versions.
WITH r AS (
  SELECT "order".M.id.S AS order_id, merchantId.S AS merchant_id, "order".M.items.L AS l,
         row_number() OVER (PARTITION BY "order".M.id.S ORDER BY landed_at DESC, file_key DESC) AS rn
  FROM order_docs WHERE "order".M.id.S IS NOT NULL),
lines AS (SELECT order_id, merchant_id, unnest(l) AS u FROM r WHERE rn = 1),
t AS (
  SELECT merchant_id, u.M.reference.S AS product_ref,
         CAST(coalesce(sum(CASE WHEN regexp_matches(u.M.quantity.N, '^-?[0-9]+$')
                                THEN CAST(u.M.quantity.N AS BIGINT) END), 0) AS BIGINT) AS total_quantity,
         count(DISTINCT order_id) AS n_orders
  FROM lines WHERE u.M.reference.S IS NOT NULL GROUP BY 1, 2),
k AS (SELECT *, row_number() OVER (PARTITION BY merchant_id ORDER BY total_quantity DESC, product_ref) AS rk FROM t)
SELECT merchant_id, CAST(rk AS INTEGER) AS rank, product_ref, total_quantity, n_orders
FROM k WHERE rk <= 10
