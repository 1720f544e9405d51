-- The 100 latest samples of each value metric.
WITH m AS (SELECT DISTINCT name, seq, value FROM metric_log WHERE NOT is_counter),
r AS (SELECT *, row_number() OVER (PARTITION BY name ORDER BY seq DESC) AS recency FROM m)
SELECT name, seq, value, CAST(recency AS INTEGER) AS recency FROM r WHERE recency <= 100
