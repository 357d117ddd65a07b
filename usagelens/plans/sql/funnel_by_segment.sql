-- Funnel counts and conversions per user segment.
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
),
counts AS (
    SELECT f.funnel_type, p.user_segment, f.funnel_step, f.step_order, count(DISTINCT f.user_id) AS users_at_step
    FROM funnel_steps f LEFT JOIN profiles p ON p.user_id = f.user_id
    GROUP BY ALL
),
w AS (
    SELECT *,
           lag(users_at_step) OVER (PARTITION BY funnel_type, user_segment ORDER BY step_order, funnel_step) AS prev_users,
           first_value(users_at_step) OVER (PARTITION BY funnel_type, user_segment ORDER BY step_order, funnel_step) AS first_users
    FROM counts
)
SELECT funnel_type, user_segment, funnel_step, step_order, users_at_step,
       CASE WHEN prev_users > 0 THEN ((20000 * users_at_step + prev_users) // (2 * prev_users)) / 100 END AS step_conversion_rate,
       CASE WHEN first_users > 0 THEN 100.0 * users_at_step / first_users ELSE 0.0 END AS conversion_rate
FROM w
