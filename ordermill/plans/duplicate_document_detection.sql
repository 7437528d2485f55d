-- Groups of documents with identical content.
WITH d AS (
  SELECT file_key, folder_date, "order".M.id.S AS order_id, status.S AS status,
         md5(to_json(struct_pack(m := merchantId, c := customerId, s := status, p := shopper, o := "order"))) AS digest
  FROM order_docs)
SELECT min(file_key) AS first_file_key, arg_min(order_id, file_key) AS order_id,
       arg_min(status, file_key) AS status, count(*) AS n_copies,
       list_sort(array_agg(file_key)) AS file_keys, min(folder_date) AS first_folder_date,
       max(folder_date) AS last_folder_date
FROM d GROUP BY digest HAVING count(*) >= 2
