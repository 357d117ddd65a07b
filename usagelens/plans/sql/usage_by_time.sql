-- Staged usage summed per hour, user and feature, with its time grains.
WITH staged AS (
    SELECT timezone('UTC', window_start) AS window_start,
           trim(user_id) AS user_id,
           lower(trim(feature)) AS feature,
           CAST(event_count AS INTEGER) AS event_count
    FROM usage_hourly
    WHERE window_start IS NOT NULL AND user_id IS NOT NULL AND feature IS NOT NULL
      AND event_count IS NOT NULL AND event_count > 0 AND event_count <= 1000
),
hourly AS (
    SELECT CAST(date_trunc('hour', window_start) AS TIMESTAMP) AS hour_start, user_id, feature,
           CAST(sum(event_count) AS BIGINT) AS event_count
    FROM staged GROUP BY ALL
)
SELECT hour_start,
       CAST(date_trunc('day', hour_start) AS TIMESTAMP) AS day_start,
       CAST(date_trunc('week', hour_start) AS TIMESTAMP) AS week_start,
       CAST(date_trunc('month', hour_start) AS TIMESTAMP) AS month_start,
       user_id, feature, event_count
FROM hourly
