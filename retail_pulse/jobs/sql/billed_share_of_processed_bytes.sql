-- Billed share of processed bytes per logged query; NULL on a zero or NULL divisor.
SELECT DISTINCT job_id, bytes_billed, bytes_processed,
    CASE WHEN bytes_processed <> 0 THEN CAST(bytes_billed AS DOUBLE) / bytes_processed END AS billed_share
FROM query_log
