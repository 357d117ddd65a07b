-- Spans starting in February 2024.
WITH staged AS (
    SELECT timezone('UTC', window_start) AS window_start,
           trim(user_id) AS user_id,
           lower(trim(feature)) AS feature,
           CAST(event_count AS INTEGER) AS event_count
    FROM usage_hourly
    WHERE window_start IS NOT NULL AND user_id IS NOT NULL AND feature IS NOT NULL
      AND event_count IS NOT NULL AND event_count > 0 AND event_count <= 1000
),
spans AS (
    SELECT user_id, min(window_start) AS session_start, max(window_start) AS session_end,
           count(DISTINCT feature) AS feature_count,
           CAST(sum(event_count) AS BIGINT) AS total_events,
           count(*) AS hourly_periods_active,
           (epoch_us(max(window_start)) - epoch_us(min(window_start))) / 3600000000.0 AS session_duration_hours
    FROM staged GROUP BY user_id
)
SELECT * FROM spans
WHERE session_start >= TIMESTAMP '2024-02-01 00:00:00' AND session_start < TIMESTAMP '2024-03-01 00:00:00'
