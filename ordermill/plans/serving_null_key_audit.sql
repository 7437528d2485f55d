-- Distinct serving rows with a null key part, with their number of copies.
SELECT customer_id, order_id, merchant_id, status, order_mount, description, tax_amount,
       "timestamp", quantity, item_name, email, phonenumber, count(*) AS copies
FROM serving_report
WHERE customer_id IS NULL OR order_id IS NULL OR merchant_id IS NULL OR status IS NULL
GROUP BY ALL
