-- Each distinct sale date shifted back 11, 12 and 23 calendar months (end of month clamped).
SELECT d.date_key, n.n, CAST(d.date_key - to_months(n.n) AS DATE) AS shifted
FROM (SELECT DISTINCT date_key FROM trx_line WHERE date_key IS NOT NULL) d,
     (SELECT CAST(unnest([11, 12, 23]) AS INTEGER) AS n) n
