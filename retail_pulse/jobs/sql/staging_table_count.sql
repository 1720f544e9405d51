-- Number of inventory tables matching temp_data_%.
SELECT 'temp_data_%' AS pattern, COUNT(*) FILTER (WHERE table_name LIKE 'temp_data_%') AS tables
FROM table_inventory
