-- One flat row per order line, plus one row for a document without lines.
WITH d AS (
  SELECT file_key, folder_date, merchantId.S AS merchant_id, customerId.S AS customer_id,
         status.S AS status, "order".M.id.S AS order_id, shopper.M.id.S AS shopper_id,
         "order".M.orderAmount.N AS order_amount, "order".M.taxAmount.N AS tax_amount,
         "order".M.items.L AS l
  FROM order_docs),
x AS (
  SELECT d.*, CAST(i - 1 AS INTEGER) AS line_index, l[i] AS u
  FROM d, range(1, coalesce(len(l), 0) + 1) t(i)
  UNION ALL
  SELECT d.*, NULL AS line_index, NULL AS u FROM d WHERE l IS NULL OR len(l) = 0)
SELECT file_key, folder_date, line_index, merchant_id, customer_id, status, order_id, shopper_id,
       order_amount, tax_amount, u.M.id.S AS basket_id, u.M.reference.S AS product_ref,
       u.M.sku.S AS sku, u.M.name.S AS product_name, u.M.quantity.N AS quantity,
       u.M.price.N AS price
FROM x
