-- Nearest-rank median and 95th percentile of landing delay per folder date.
WITH l AS (
  SELECT folder_date,
         (epoch_us(landed_at) - epoch_us(strptime("order".M."timestamp".S, '%Y-%m-%dT%H:%M:%S.%gZ'))) / 1e6 AS latency
  FROM order_docs
  WHERE regexp_matches("order".M."timestamp".S, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z$')),
r AS (SELECT *, row_number() OVER (PARTITION BY folder_date ORDER BY latency) AS rn,
             count(*) OVER (PARTITION BY folder_date) AS n FROM l)
SELECT folder_date, max(n) AS n,
       max(latency) FILTER (WHERE rn = greatest(1, ceil(0.5 * n))) AS p50,
       max(latency) FILTER (WHERE rn = greatest(1, ceil(0.95 * n))) AS p95,
       max(latency) AS max_latency
FROM r GROUP BY 1
