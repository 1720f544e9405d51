-- Flagged, slow, large and both-slow-and-large query counts.
WITH q AS (
    SELECT DISTINCT job_id, COALESCE(execution_time_seconds >= 420, false) AS is_slow,
        COALESCE(bytes_processed, 0) >= 21474836480 AS is_large
    FROM query_log
)
SELECT COUNT(*) FILTER (WHERE is_slow OR is_large) AS flagged,
    COUNT(*) FILTER (WHERE is_slow) AS slow,
    COUNT(*) FILTER (WHERE is_large) AS large,
    COUNT(*) FILTER (WHERE is_slow AND is_large) AS both
FROM q
