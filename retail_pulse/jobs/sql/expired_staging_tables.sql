-- The 100 oldest tables matching temp_data_% created more than one hour before 2025-01-15 00:00 UTC.
SELECT table_name, created_at,
    CAST(trunc((epoch_us(TIMESTAMPTZ '2025-01-15 00:00:00+00') - epoch_us(created_at)) / 3600000000.0) AS BIGINT)
        AS age_hours
FROM table_inventory
WHERE table_name LIKE 'temp_data_%' AND created_at < TIMESTAMPTZ '2025-01-14 23:00:00+00'
ORDER BY created_at ASC NULLS FIRST, table_name
LIMIT 100
