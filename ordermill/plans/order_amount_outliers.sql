-- Orders more than five median absolute deviations from their merchant's median amount.
WITH r AS (
  SELECT "order".M.id.S AS order_id, merchantId.S AS merchant_id, "order".M.orderAmount.N AS a,
         row_number() OVER (PARTITION BY "order".M.id.S ORDER BY landed_at DESC, file_key DESC) AS rn
  FROM order_docs WHERE "order".M.id.S IS NOT NULL),
l AS (SELECT order_id, merchant_id, CAST(a AS DECIMAL(38,2)) AS amount FROM r
      WHERE rn = 1 AND merchant_id IS NOT NULL AND regexp_matches(a, '^-?[0-9]+(\.[0-9]+)?$')),
m AS (SELECT merchant_id, median(amount) AS m FROM l GROUP BY 1),
d AS (SELECT l.*, m.m, abs(amount - m.m) AS dev FROM l JOIN m USING (merchant_id)),
s AS (SELECT merchant_id, median(dev) AS s FROM d GROUP BY 1)
SELECT merchant_id, order_id, amount AS order_amount, CAST(m AS DECIMAL(38,4)) AS median_amount,
       CAST(s AS DECIMAL(38,4)) AS mad
FROM d JOIN s USING (merchant_id) WHERE s > 0 AND dev > 5 * s
