-- Documents whose line list is empty, null or absent.
SELECT file_key, folder_date, "order".M.id.S AS order_id,
       CASE WHEN "order".M.items IS NULL THEN 'absent'
            WHEN "order".M.items.L IS NULL THEN 'null_list'
            ELSE 'empty' END AS state
FROM order_docs
WHERE "order".M.items IS NULL OR "order".M.items.L IS NULL OR len("order".M.items.L) = 0
