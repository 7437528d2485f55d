-- Documents per merchant per UTC hour of order time, for order times in the exact ISO form.
SELECT date_trunc('hour', strptime("order".M."timestamp".S, '%Y-%m-%dT%H:%M:%S.%gZ')) AS window_start,
       merchantId.S AS merchant_id, count(*) AS n_docs
FROM order_docs
WHERE regexp_matches("order".M."timestamp".S, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z$')
GROUP BY 1, 2
