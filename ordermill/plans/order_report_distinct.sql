-- Distinct order report of the newest folder date, from that day's batch alone.
WITH d AS (SELECT max(folder_date) AS run_date FROM order_docs),
batch AS (SELECT * FROM order_docs WHERE folder_date = (SELECT run_date FROM d)),
lines AS (SELECT unnest("order".M.items.L) AS line FROM batch),
order_head AS (
  SELECT DISTINCT customerId.S AS customer_id, merchantId.S AS merchant_id,
         "order".M.id.S AS order_id, shopper.M.id.S AS shopper_id, status.S AS status
  FROM batch),
orders AS (
  SELECT DISTINCT "order".M.id.S AS id, "order".M.reference.S AS reference,
         "order".M.orderAmount.N AS order_mount, "order".M.description.S AS description,
         "order".M.taxAmount.N AS tax_amount, "order".M.items.L[1].M.id.S AS items_id,
         "order".M."timestamp".S AS "timestamp"
  FROM batch),
order_items AS (
  SELECT DISTINCT line.M.id.S AS id, line.M.reference.S AS item_id, line.M.quantity.N AS quantity
  FROM lines),
items AS (
  SELECT DISTINCT line.M.reference.S AS id, line.M.image.S AS image, line.M.price.N AS price,
         line.M.name.S AS name, line.M.sku.S AS sku, line.M.url.S AS url
  FROM lines),
shopper AS (
  SELECT DISTINCT shopper.M.id.S AS id, shopper.M.firstName.S AS firstName,
         shopper.M.lastName.S AS lastName, shopper.M.phone.S AS phone,
         shopper.M.billingAddress.M.id.S AS billingAddress_id, shopper.M.birthDate.S AS birthDate,
         shopper.M.email.S AS email, shopper.M."timestamp".S AS "timestamp"
  FROM batch),
billing_address AS (
  SELECT DISTINCT a.id.S AS id, a.number.S AS number, a.zipCode.S AS zipCode,
         a.phoneNumber.S AS phoneNumber, a.city.S AS city, a.street.S AS street,
         a.state.S AS state, a."timestamp".S AS "timestamp"
  FROM (SELECT shopper.M.billingAddress.M AS a FROM batch))
SELECT DISTINCT h.customer_id, h.order_id, h.merchant_id, h.status, o.order_mount,
       o.description, o.tax_amount, o."timestamp", l.quantity, i.name AS item_name,
       s.email, a.phoneNumber, (SELECT run_date FROM d) AS "date"
FROM order_head h
LEFT JOIN orders o ON o.id = h.order_id
LEFT JOIN order_items l ON l.id = o.items_id
LEFT JOIN items i ON i.id = l.item_id
LEFT JOIN shopper s ON s.id = h.shopper_id
LEFT JOIN billing_address a ON a.id = s.billingAddress_id
