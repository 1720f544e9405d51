-- Revenue and lines per site of ITA in June 2024.
SELECT site_key, CAST(SUM(sal_amt_wtax * euro_rate) AS DOUBLE) AS revenue, COUNT(*) AS lines
FROM trx_line
WHERE date_key >= DATE '2024-06-01' AND date_key < DATE '2024-07-01' AND country_key = 'ITA'
GROUP BY site_key
