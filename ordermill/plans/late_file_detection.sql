-- Files landing at or after 23:00 UTC on their folder date.
SELECT file_key, folder_date, landed_at,
       (epoch_us(landed_at) - epoch_us(CAST(folder_date || ' 23:00:00+00' AS TIMESTAMPTZ))) / 3600e6 AS hours_late
FROM order_docs
WHERE landed_at >= CAST(folder_date || ' 23:00:00+00' AS TIMESTAMPTZ)
