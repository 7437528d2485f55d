-- Orders, merchants and order-date range per shopper.
SELECT shopper.M.id.S AS shopper_id, count(DISTINCT "order".M.id.S) AS n_orders,
       count(DISTINCT merchantId.S) AS n_merchants,
       min(substr("order".M."timestamp".S, 1, 10)) AS first_order_date,
       max(substr("order".M."timestamp".S, 1, 10)) AS last_order_date
FROM order_docs
WHERE shopper.M.id.S IS NOT NULL AND "order".M.id.S IS NOT NULL
GROUP BY 1
