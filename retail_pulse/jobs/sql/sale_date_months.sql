-- Each distinct sale date with the first day of its month.
SELECT DISTINCT date_key, CAST(date_trunc('month', date_key) AS DATE) AS month
FROM trx_line WHERE date_key IS NOT NULL
