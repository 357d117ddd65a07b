-- One feature row per profile.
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
),
furthest AS (
    SELECT user_id,
           max(step_order) FILTER (WHERE funnel_type = 'onboarding') AS onboarding_step,
           max(step_order) FILTER (WHERE funnel_type = 'feature_adoption') AS adoption_step,
           max(step_order) FILTER (WHERE funnel_type = 'workflow_completion') AS workflow_step
    FROM funnel_steps GROUP BY user_id
)
SELECT p.user_id, p.gender, p.age, p.user_segment, p.region,
       coalesce(s.feature_count, 0) AS feature_count, coalesce(s.total_events, 0) AS total_events,
       coalesce(s.hourly_periods_active, 0) AS hourly_periods_active, s.session_duration_hours,
       f.onboarding_step, f.adoption_step, f.workflow_step
FROM profiles p LEFT JOIN spans s ON s.user_id = p.user_id LEFT JOIN furthest f ON f.user_id = p.user_id
