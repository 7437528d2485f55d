-- Basket ids on lines of two or more orders.
WITH p AS (
  SELECT DISTINCT u.M.id.S AS basket_id, order_id
  FROM (SELECT "order".M.id.S AS order_id, unnest("order".M.items.L) AS u FROM order_docs)
  WHERE u.M.id.S IS NOT NULL AND order_id IS NOT NULL)
SELECT basket_id, count(*) AS n_orders, list_sort(array_agg(order_id)) AS order_ids
FROM p GROUP BY basket_id HAVING count(*) >= 2
