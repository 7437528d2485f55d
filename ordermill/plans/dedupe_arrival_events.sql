-- Created objects named by notifications, with delivery counts and whether they landed.
WITH r AS (
  SELECT received_at, unnest("Records") AS rec FROM arrival_events),
k AS (
  SELECT received_at, rec.eventName AS event_name, rec.s3.bucket."name" AS bucket,
         url_decode(replace(rec.s3.object."key", '+', ' ')) AS "key"
  FROM r),
o AS (
  SELECT bucket, "key", min(received_at) AS first_received_at, count(*) AS deliveries
  FROM k WHERE starts_with(event_name, 'ObjectCreated') AND NOT ends_with("key", '/')
  GROUP BY 1, 2)
SELECT o.*, EXISTS (SELECT 1 FROM landed_files f WHERE f.bucket = o.bucket AND f.file_key = o."key") AS landed
FROM o
