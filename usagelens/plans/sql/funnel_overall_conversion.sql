-- Users against the funnel's first step present.
WITH counts AS (
    SELECT funnel_type, funnel_step, step_order, count(DISTINCT user_id) AS users_at_step
    FROM funnel_steps GROUP BY ALL
),
firsts AS (
    SELECT *, first_value(users_at_step) OVER (PARTITION BY funnel_type ORDER BY step_order, funnel_step) AS first_users
    FROM counts
)
SELECT funnel_type, funnel_step, step_order, users_at_step,
       CASE WHEN first_users > 0 THEN 100.0 * users_at_step / first_users ELSE 0.0 END AS conversion_rate,
       100.0 - CASE WHEN first_users > 0 THEN 100.0 * users_at_step / first_users ELSE 0.0 END AS drop_off_rate
FROM firsts
