-- Every record of every arrival notification with its form-decoded key.
WITH r AS (
  SELECT event_id, received_at, CAST(i - 1 AS INTEGER) AS record_index, "Records"[i] AS rec
  FROM arrival_events, range(1, len("Records") + 1) t(i)),
k AS (
  SELECT *, url_decode(replace(rec.s3.object."key", '+', ' ')) AS "key", rec.s3.bucket."name" AS bucket
  FROM r)
SELECT event_id, received_at, record_index, rec.eventName AS event_name, bucket, "key",
       split_part("key", '/', -1) AS file_name, bucket || '/' || "key" AS path,
       rec.s3.object.size AS size
FROM k
