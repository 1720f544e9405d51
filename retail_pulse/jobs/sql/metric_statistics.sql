-- Count, sum, average, min and max per exact metric name; counters are only summed.
SELECT name, bool_or(is_counter) AS is_counter,
    CASE WHEN bool_or(is_counter) THEN NULL ELSE COUNT(value) END AS count,
    CASE WHEN bool_or(is_counter) THEN SUM(value) ELSE COALESCE(SUM(value), 0.0) END AS sum,
    CASE WHEN bool_or(is_counter) THEN NULL ELSE SUM(value) / NULLIF(COUNT(value), 0) END AS avg,
    CASE WHEN bool_or(is_counter) THEN NULL ELSE MIN(value) END AS min,
    CASE WHEN bool_or(is_counter) THEN NULL ELSE MAX(value) END AS max
FROM metric_log
GROUP BY name
