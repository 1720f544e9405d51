-- Each query's three longest usable stages; ties keep plan order.
WITH s AS (
    SELECT DISTINCT job_id, stage_id, stage_name, end_ms - start_ms AS duration_ms
    FROM stage_log
    WHERE start_ms IS NOT NULL AND start_ms <> 0 AND end_ms IS NOT NULL AND end_ms <> 0
), r AS (
    SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY duration_ms DESC, stage_id ASC) AS rank FROM s
)
SELECT job_id, CAST(rank AS INTEGER) AS rank, stage_id, stage_name, duration_ms FROM r WHERE rank <= 3
