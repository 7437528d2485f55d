-- First twenty serving rows in ascending order of all twelve columns, nulls first.
SELECT customer_id, order_id, merchant_id, status, order_mount, description, tax_amount,
       "timestamp", quantity, item_name, email, phonenumber
FROM serving_report
ORDER BY customer_id NULLS FIRST, order_id NULLS FIRST, merchant_id NULLS FIRST,
         status NULLS FIRST, order_mount NULLS FIRST, description NULLS FIRST,
         tax_amount NULLS FIRST, "timestamp" NULLS FIRST, quantity NULLS FIRST,
         item_name NULLS FIRST, email NULLS FIRST, phonenumber NULLS FIRST
LIMIT 20
