-- Documents per calendar day from the first to the last folder date.
WITH c AS (SELECT folder_date, count(*) AS n FROM order_docs GROUP BY 1),
cal AS (SELECT strftime(d, '%Y-%m-%d') AS folder_date
        FROM (SELECT unnest(generate_series(min(folder_date)::DATE, max(folder_date)::DATE, INTERVAL 1 DAY)) AS d
              FROM order_docs))
SELECT cal.folder_date, coalesce(c.n, 0) AS n_docs, coalesce(c.n, 0) > 0 AS proceed
FROM cal LEFT JOIN c USING (folder_date)
