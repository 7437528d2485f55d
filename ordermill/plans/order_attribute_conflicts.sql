-- Orders whose documents disagree on merchant, customer or shopper; null counts as a value.
SELECT "order".M.id.S AS order_id,
       count(DISTINCT coalesce('v' || merchantId.S, 'null')) AS n_merchants,
       count(DISTINCT coalesce('v' || customerId.S, 'null')) AS n_customers,
       count(DISTINCT coalesce('v' || shopper.M.id.S, 'null')) AS n_shoppers,
       count(*) AS n_docs
FROM order_docs WHERE "order".M.id.S IS NOT NULL
GROUP BY 1
HAVING n_merchants >= 2 OR n_customers >= 2 OR n_shoppers >= 2
