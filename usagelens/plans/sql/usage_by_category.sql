-- Events and users per category, unmapped features under 'other'.
WITH staged AS (
    SELECT timezone('UTC', window_start) AS window_start,
           trim(user_id) AS user_id,
           lower(trim(feature)) AS feature,
           CAST(event_count AS INTEGER) AS event_count
    FROM usage_hourly
    WHERE window_start IS NOT NULL AND user_id IS NOT NULL AND feature IS NOT NULL
      AND event_count IS NOT NULL AND event_count > 0 AND event_count <= 1000
)
SELECT coalesce(c.category, 'other') AS category,
       CAST(sum(s.event_count) AS BIGINT) AS total_events,
       count(DISTINCT s.user_id) AS unique_users
FROM staged s LEFT JOIN feature_categories c ON c.feature = s.feature
GROUP BY 1
