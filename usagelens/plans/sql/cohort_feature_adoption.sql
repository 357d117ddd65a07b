-- Cohort month by feature over events since 2024-01-16 (90 days before 2024-04-15).
WITH users AS (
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
SELECT CAST(date_trunc('month', p.join_date) AS DATE) AS cohort_month, e.feature,
       count(DISTINCT e.user_id) AS active_users, count(*) AS total_events
FROM app_events e JOIN profiles p ON p.user_id = e.user_id
WHERE timezone('UTC', e."timestamp") >= TIMESTAMP '2024-01-16 00:00:00'
GROUP BY ALL
