-- Customers linked to several shoppers and shoppers linked to several customers.
WITH l AS (
  SELECT DISTINCT customerId.S AS c, shopper.M.id.S AS s FROM order_docs
  WHERE customerId.S IS NOT NULL AND shopper.M.id.S IS NOT NULL)
SELECT 'customer' AS kind, c AS id, list_sort(array_agg(s)) AS linked_ids
FROM l GROUP BY c HAVING count(*) >= 2
UNION ALL
SELECT 'shopper' AS kind, s AS id, list_sort(array_agg(c)) AS linked_ids
FROM l GROUP BY s HAVING count(*) >= 2
