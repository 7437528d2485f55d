-- Product names carried by two or more product references.
WITH p AS (
  SELECT DISTINCT u.M.name.S AS name, u.M.reference.S AS ref
  FROM (SELECT unnest("order".M.items.L) AS u FROM order_docs)
  WHERE u.M.name.S IS NOT NULL AND u.M.reference.S IS NOT NULL)
SELECT name, count(*) AS n_products, list_sort(array_agg(ref)) AS product_refs
FROM p GROUP BY name HAVING count(*) >= 2
