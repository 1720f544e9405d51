-- Distinct queries that ran 420 s or more or processed 20 GiB or more (NULL bytes as 0).
WITH q AS (
    SELECT DISTINCT job_id, execution_time_seconds, COALESCE(bytes_processed, 0) AS bytes_processed, cache_hit
    FROM query_log
)
SELECT job_id, execution_time_seconds, bytes_processed,
    bytes_processed / 1073741824.0 AS gb_processed,
    COALESCE(execution_time_seconds >= 420, false) AS is_slow,
    bytes_processed >= 21474836480 AS is_large,
    cache_hit
FROM q
WHERE COALESCE(execution_time_seconds >= 420, false) OR bytes_processed >= 21474836480
