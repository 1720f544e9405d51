-- Inventory tables whose name matches temp_data_% (underscore is a wildcard).
SELECT table_name, created_at, row_count, size_bytes, table_type, expires_at
FROM table_inventory WHERE table_name LIKE 'temp_data_%'
