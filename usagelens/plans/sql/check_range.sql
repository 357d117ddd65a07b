-- Stored hourly rows with event_count outside 1..1000.
SELECT 'event_count' AS column_name, CAST(1 AS BIGINT) AS lo, CAST(1000 AS BIGINT) AS hi,
       count(*) FILTER (WHERE event_count < 1 OR event_count > 1000) AS failing_rows
FROM usage_hourly
