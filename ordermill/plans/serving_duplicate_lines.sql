-- Distinct serving rows that occur two or more times.
SELECT customer_id, order_id, merchant_id, status, order_mount, description, tax_amount,
       "timestamp", quantity, item_name, email, phonenumber, count(*) AS copies
FROM serving_report
GROUP BY ALL
HAVING count(*) >= 2
