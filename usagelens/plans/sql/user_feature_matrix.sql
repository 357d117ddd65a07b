-- Per user and feature: events, rows, first and latest use, whole days between.
WITH staged AS (
    SELECT timezone('UTC', window_start) AS window_start,
           trim(user_id) AS user_id,
           lower(trim(feature)) AS feature,
           CAST(event_count AS INTEGER) AS event_count
    FROM usage_hourly
    WHERE window_start IS NOT NULL AND user_id IS NOT NULL AND feature IS NOT NULL
      AND event_count IS NOT NULL AND event_count > 0 AND event_count <= 1000
)
SELECT user_id, feature,
       CAST(sum(event_count) AS BIGINT) AS total_feature_events,
       count(*) AS feature_usage_sessions,
       min(window_start) AS first_feature_use,
       max(window_start) AS latest_feature_use,
       (epoch_us(max(window_start)) - epoch_us(min(window_start))) // 86400000000 AS feature_usage_span_days
FROM staged
GROUP BY ALL
