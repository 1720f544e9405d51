-- Late lines per UTC landing day, country and sale month.
WITH l AS (
    SELECT CAST(load_ts AT TIME ZONE 'UTC' AS DATE) AS landing_day, country_key,
        CAST(date_trunc('month', date_key) AS DATE) AS month, sal_amt_wtax * euro_rate AS eur
    FROM trx_line
    WHERE (load_ts AT TIME ZONE 'UTC') >= CAST(date_trunc('month', date_key) + INTERVAL 1 MONTH + INTERVAL 5 DAY AS TIMESTAMP)
)
SELECT landing_day, country_key, month, COUNT(*) AS late_lines, CAST(SUM(eur) AS DOUBLE) AS late_revenue
FROM l GROUP BY 1, 2, 3
