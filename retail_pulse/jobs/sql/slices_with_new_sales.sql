-- Logged slices with sales rows of their 24 months landing after their last successful load.
WITH slices AS (
    SELECT month, country, MAX(CASE WHEN success THEN finished_at END) AS last_load
    FROM run_log WHERE country IN ('ITA', 'ESP') GROUP BY month, country
), rows AS (
    SELECT country_key, date_key, load_ts FROM trx_line
    UNION ALL
    SELECT country_key, date_key, load_ts FROM trx_header
)
SELECT s.month, s.country, s.last_load, COUNT(*) AS changed_rows
FROM slices s
JOIN rows r ON r.country_key = s.country
 AND r.date_key >= s.month - INTERVAL 23 MONTH AND r.date_key < s.month + INTERVAL 1 MONTH
 AND (s.last_load IS NULL OR r.load_ts > s.last_load)
GROUP BY s.month, s.country, s.last_load
