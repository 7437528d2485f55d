-- Shoppers with two or more phones, emails or billing addresses.
SELECT shopper.M.id.S AS shopper_id, count(DISTINCT shopper.M.phone.S) AS n_phones,
       count(DISTINCT shopper.M.email.S) AS n_emails,
       count(DISTINCT shopper.M.billingAddress.M.id.S) AS n_addresses, count(*) AS n_docs
FROM order_docs WHERE shopper.M.id.S IS NOT NULL
GROUP BY 1
HAVING count(DISTINCT shopper.M.phone.S) >= 2 OR count(DISTINCT shopper.M.email.S) >= 2
    OR count(DISTINCT shopper.M.billingAddress.M.id.S) >= 2
