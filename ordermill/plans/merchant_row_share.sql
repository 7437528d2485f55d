-- Documents per merchant and their share of all documents.
SELECT merchantId.S AS merchant_id, count(*) AS n_docs,
       count(*) / (SELECT count(*) FROM order_docs)::DOUBLE AS share
FROM order_docs GROUP BY 1
