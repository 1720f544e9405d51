-- Whole hours from each table's creation to 2025-01-15 00:00 UTC, truncated toward zero.
SELECT table_name, created_at,
    CAST(trunc((epoch_us(TIMESTAMPTZ '2025-01-15 00:00:00+00') - epoch_us(created_at)) / 3600000000.0) AS BIGINT)
        AS age_hours
FROM table_inventory
