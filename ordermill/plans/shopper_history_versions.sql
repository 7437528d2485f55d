-- Versions of each shopper's contact details with validity intervals.
WITH d AS (
  SELECT shopper.M.id.S AS shopper_id, landed_at, file_key,
         shopper.M.firstName.S AS first_name, shopper.M.lastName.S AS last_name,
         shopper.M.phone.S AS phone, shopper.M.email.S AS email,
         shopper.M.billingAddress.M.id.S AS billing_address_id
  FROM order_docs WHERE shopper.M.id.S IS NOT NULL),
l AS (
  SELECT *, lag(struct_pack(a := first_name, b := last_name, c := phone, d := email, e := billing_address_id))
              OVER (PARTITION BY shopper_id ORDER BY landed_at, file_key) AS prev,
            row_number() OVER (PARTITION BY shopper_id ORDER BY landed_at, file_key) AS rn
  FROM d),
s AS (
  SELECT * FROM l
  WHERE rn = 1 OR prev IS DISTINCT FROM
        struct_pack(a := first_name, b := last_name, c := phone, d := email, e := billing_address_id))
SELECT shopper_id,
       CAST(row_number() OVER (PARTITION BY shopper_id ORDER BY landed_at, file_key) AS INTEGER) AS version,
       landed_at AS valid_from,
       lead(landed_at) OVER (PARTITION BY shopper_id ORDER BY landed_at, file_key) AS valid_to,
       lead(landed_at) OVER (PARTITION BY shopper_id ORDER BY landed_at, file_key) IS NULL AS is_current,
       first_name, last_name, phone, email, billing_address_id
FROM s
