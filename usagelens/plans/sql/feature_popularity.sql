-- Per-feature popularity over staged usage; events per user rounded half up.
WITH staged AS (
    SELECT timezone('UTC', window_start) AS window_start,
           trim(user_id) AS user_id,
           lower(trim(feature)) AS feature,
           CAST(event_count AS INTEGER) AS event_count
    FROM usage_hourly
    WHERE window_start IS NOT NULL AND user_id IS NOT NULL AND feature IS NOT NULL
      AND event_count IS NOT NULL AND event_count > 0 AND event_count <= 1000
),
popularity AS (
    SELECT feature,
           CAST(sum(event_count) AS BIGINT) AS total_events,
           count(DISTINCT user_id) AS unique_users,
           count(DISTINCT CAST(window_start AS DATE)) AS active_days,
           avg(event_count) AS avg_events_per_occurrence
    FROM staged
    GROUP BY feature
)
SELECT feature, total_events, unique_users, active_days, avg_events_per_occurrence,
       ((200 * total_events + unique_users) // (2 * unique_users)) / 100 AS events_per_user
FROM popularity
