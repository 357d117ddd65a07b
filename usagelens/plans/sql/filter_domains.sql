-- Date range, features and users offered by the dashboard filters.
WITH staged AS (
    SELECT timezone('UTC', window_start) AS window_start,
           trim(user_id) AS user_id,
           lower(trim(feature)) AS feature,
           CAST(event_count AS INTEGER) AS event_count
    FROM usage_hourly
    WHERE window_start IS NOT NULL AND user_id IS NOT NULL AND feature IS NOT NULL
      AND event_count IS NOT NULL AND event_count > 0 AND event_count <= 1000
)
SELECT 'first_date' AS dimension, strftime(min(window_start), '%Y-%m-%d') AS value FROM staged HAVING count(*) > 0
UNION ALL
SELECT 'last_date', strftime(max(window_start), '%Y-%m-%d') FROM staged HAVING count(*) > 0
UNION ALL
SELECT DISTINCT 'feature', feature FROM staged
UNION ALL
SELECT DISTINCT 'user', user_id FROM staged
