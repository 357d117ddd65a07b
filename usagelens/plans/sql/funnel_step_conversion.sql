-- Users against the previous step present, half up to 2 places.
WITH counts AS (
    SELECT funnel_type, funnel_step, step_order, count(DISTINCT user_id) AS users_at_step
    FROM funnel_steps GROUP BY ALL
),
prev AS (
    SELECT *, lag(users_at_step) OVER (PARTITION BY funnel_type ORDER BY step_order, funnel_step) AS users_at_previous_step
    FROM counts
)
SELECT funnel_type, funnel_step, step_order, users_at_step, users_at_previous_step,
       CASE WHEN users_at_previous_step > 0
            THEN ((20000 * users_at_step + users_at_previous_step) // (2 * users_at_previous_step)) / 100 END
           AS step_conversion_rate
FROM prev
