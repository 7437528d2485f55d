-- Revenue per merchant and order date over latest versions.
WITH r AS (
  SELECT merchantId.S AS merchant_id, substr("order".M."timestamp".S, 1, 10) AS order_date,
         upper(trim(status.S)) AS status, "order".M.orderAmount.N AS a, "order".M.taxAmount.N AS t,
         row_number() OVER (PARTITION BY "order".M.id.S ORDER BY landed_at DESC, file_key DESC) AS rn
  FROM order_docs WHERE "order".M.id.S IS NOT NULL),
l AS (SELECT * FROM r WHERE rn = 1)
SELECT merchant_id, order_date, count(*) AS n_orders,
       count(*) FILTER (WHERE status = 'CANCELLED') AS cancelled_orders,
       CAST(coalesce(sum(CAST(a AS DECIMAL(38,2))) FILTER (
         WHERE status IS DISTINCT FROM 'CANCELLED' AND regexp_matches(a, '^-?[0-9]+(\.[0-9]+)?$')), 0)
         AS DECIMAL(38,2)) AS gross_amount,
       CAST(coalesce(sum(CAST(t AS DECIMAL(38,2))) FILTER (
         WHERE status IS DISTINCT FROM 'CANCELLED' AND regexp_matches(t, '^-?[0-9]+(\.[0-9]+)?$')), 0)
         AS DECIMAL(38,2)) AS tax_amount
FROM l GROUP BY 1, 2
