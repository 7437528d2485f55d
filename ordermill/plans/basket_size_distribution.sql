-- Orders by number of lines in their latest version.
WITH r AS (
  SELECT CAST(coalesce(len("order".M.items.L), 0) AS INTEGER) AS n_lines,
         row_number() OVER (PARTITION BY "order".M.id.S ORDER BY landed_at DESC, file_key DESC) AS rn
  FROM order_docs WHERE "order".M.id.S IS NOT NULL)
SELECT n_lines, count(*) AS n_orders FROM r WHERE rn = 1 GROUP BY 1
