-- Line ids in list order and list length per document.
SELECT file_key, list_transform("order".M.items.L, lambda x: x.M.id.S) AS item_ids,
       CAST(len("order".M.items.L) AS INTEGER) AS n_items
FROM order_docs
