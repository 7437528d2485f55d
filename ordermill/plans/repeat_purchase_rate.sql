-- Share of each merchant's shoppers with two or more distinct orders there.
WITH s AS (
  SELECT merchantId.S AS merchant_id, shopper.M.id.S AS shopper_id,
         count(DISTINCT "order".M.id.S) AS n
  FROM order_docs
  WHERE merchantId.S IS NOT NULL AND shopper.M.id.S IS NOT NULL AND "order".M.id.S IS NOT NULL
  GROUP BY 1, 2)
SELECT merchant_id, count(*) AS n_shoppers, count(*) FILTER (WHERE n >= 2) AS n_repeat,
       (count(*) FILTER (WHERE n >= 2))::DOUBLE / count(*) AS repeat_rate
FROM s GROUP BY 1
