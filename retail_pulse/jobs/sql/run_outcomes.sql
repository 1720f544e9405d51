-- Per run: months attempted and fully succeeded, rows loaded, and the run status.
WITH runs AS (SELECT DISTINCT * FROM run_log),
months AS (
    SELECT run_id, month, bool_and(success) AS ok, SUM(CASE WHEN success THEN row_count END) AS rows
    FROM runs GROUP BY run_id, month
)
SELECT run_id, COUNT(*) AS months, COUNT(*) FILTER (WHERE ok) AS successful_months,
    COUNT(*) - COUNT(*) FILTER (WHERE ok) AS failed_months,
    CAST(COALESCE(SUM(rows), 0) AS BIGINT) AS rows_loaded,
    CASE WHEN COUNT(*) = COUNT(*) FILTER (WHERE ok) THEN 'success' ELSE 'partial_success' END AS status
FROM months GROUP BY run_id
