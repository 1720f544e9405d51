-- Lines landing 5 days or more after their sale month closed, per sale month and country (UTC).
WITH l AS (
    SELECT CAST(date_trunc('month', date_key) AS DATE) AS month, country_key, sal_amt_wtax * euro_rate AS eur,
        (load_ts AT TIME ZONE 'UTC') >= CAST(date_trunc('month', date_key) + INTERVAL 1 MONTH + INTERVAL 5 DAY AS TIMESTAMP)
            AS late
    FROM trx_line
)
SELECT month, country_key, COUNT(*) AS lines, COUNT(*) FILTER (WHERE late) AS late_lines,
    CAST(SUM(eur) FILTER (WHERE late) AS DOUBLE) AS late_revenue,
    COUNT(*) FILTER (WHERE late) / COUNT(*) AS late_share
FROM l GROUP BY month, country_key
