-- Staged usage with the UTC calendar parts of window_start.
WITH staged AS (
    SELECT timezone('UTC', window_start) AS window_start,
           trim(user_id) AS user_id,
           lower(trim(feature)) AS feature,
           CAST(event_count AS INTEGER) AS event_count
    FROM usage_hourly
    WHERE window_start IS NOT NULL AND user_id IS NOT NULL AND feature IS NOT NULL
      AND event_count IS NOT NULL AND event_count > 0 AND event_count <= 1000
)
SELECT window_start, user_id, feature, event_count,
       CAST(year(window_start) AS INTEGER) AS year, CAST(month(window_start) AS INTEGER) AS month,
       CAST(day(window_start) AS INTEGER) AS day, CAST(hour(window_start) AS INTEGER) AS hour
FROM staged
