-- NULL rows of the declared not-null columns of the stored hourly fact.
SELECT 'window_start' AS column_name, count(*) FILTER (WHERE window_start IS NULL) AS null_rows FROM usage_hourly
UNION ALL
SELECT 'event_count', count(*) FILTER (WHERE event_count IS NULL) FROM usage_hourly
