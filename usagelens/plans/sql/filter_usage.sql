-- Staged usage inside the default dashboard range, February 2024.
WITH staged AS (
    SELECT timezone('UTC', window_start) AS window_start,
           trim(user_id) AS user_id,
           lower(trim(feature)) AS feature,
           CAST(event_count AS INTEGER) AS event_count
    FROM usage_hourly
    WHERE window_start IS NOT NULL AND user_id IS NOT NULL AND feature IS NOT NULL
      AND event_count IS NOT NULL AND event_count > 0 AND event_count <= 1000
)
SELECT window_start, user_id, feature, event_count
FROM staged
WHERE window_start >= TIMESTAMP '2024-02-01 00:00:00' AND window_start < TIMESTAMP '2024-03-01 00:00:00'
