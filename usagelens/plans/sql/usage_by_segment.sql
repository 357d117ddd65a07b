-- Events and users per user segment and feature.
WITH staged AS (
    SELECT timezone('UTC', window_start) AS window_start,
           trim(user_id) AS user_id,
           lower(trim(feature)) AS feature,
           CAST(event_count AS INTEGER) AS event_count
    FROM usage_hourly
    WHERE window_start IS NOT NULL AND user_id IS NOT NULL AND feature IS NOT NULL
      AND event_count IS NOT NULL AND event_count > 0 AND event_count <= 1000
),
users AS (
    SELECT user_id, gender,
           CAST(date_diff('day', birth_date, DATE '2024-04-01') AS DOUBLE) / 365 AS age,
           CASE WHEN subscription_tier = 'premium' THEN 'Premium'
                WHEN trial_end_date IS NULL THEN 'Free' ELSE 'Trial' END AS user_segment,
           region, join_date, is_active
    FROM registrations
),
profiles AS (
    SELECT * FROM users
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY join_date DESC NULLS LAST, gender DESC NULLS LAST,
                                           age DESC NULLS LAST, user_segment DESC NULLS LAST, region DESC NULLS LAST,
                                           join_date DESC NULLS LAST, is_active DESC NULLS LAST) = 1
)
SELECT p.user_segment AS segment_value, s.feature,
       CAST(sum(s.event_count) AS BIGINT) AS total_events, count(DISTINCT s.user_id) AS unique_users
FROM staged s LEFT JOIN profiles p ON p.user_id = s.user_id
GROUP BY ALL
