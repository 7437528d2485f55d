-- Documents with lines whose amount differs from line prices plus tax.
WITH d AS (
  SELECT file_key, "order".M.id.S AS order_id, "order".M.orderAmount.N AS a,
         "order".M.taxAmount.N AS t, "order".M.items.L AS l
  FROM order_docs WHERE len("order".M.items.L) >= 1),
p AS (SELECT file_key, u.M.price.N AS price FROM (SELECT file_key, unnest(l) AS u FROM d)),
s AS (
  SELECT file_key,
         sum(CAST(price AS DECIMAL(38,2))) FILTER (WHERE regexp_matches(price, '^-?[0-9]+(\.[0-9]+)?$')) AS lines_total,
         bool_and(coalesce(regexp_matches(price, '^-?[0-9]+(\.[0-9]+)?$'), false)) AS ok
  FROM p GROUP BY file_key),
r AS (
  SELECT d.file_key, d.order_id, CAST(d.a AS DECIMAL(38,2)) AS order_amount, s.lines_total,
         CAST(d.t AS DECIMAL(38,2)) AS tax_amount
  FROM d JOIN s USING (file_key)
  WHERE s.ok AND regexp_matches(d.a, '^-?[0-9]+(\.[0-9]+)?$')
    AND regexp_matches(d.t, '^-?[0-9]+(\.[0-9]+)?$'))
SELECT file_key, order_id, order_amount, lines_total, tax_amount,
       CAST(order_amount - lines_total - tax_amount AS DECIMAL(38,2)) AS difference
FROM r WHERE order_amount <> lines_total + tax_amount
