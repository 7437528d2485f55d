-- Files, distinct orders and late files per landing hour.
SELECT date_trunc('hour', landed_at) AS hour_start, count(*) AS n_files,
       count(DISTINCT "order".M.id.S) AS n_orders,
       count(*) FILTER (WHERE landed_at >= CAST(folder_date || ' 23:00:00+00' AS TIMESTAMPTZ)) AS n_late
FROM order_docs GROUP BY 1
