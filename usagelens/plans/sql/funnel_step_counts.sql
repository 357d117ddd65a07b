-- Distinct users per funnel step.
WITH counts AS (
    SELECT funnel_type, funnel_step, step_order, count(DISTINCT user_id) AS users_at_step
    FROM funnel_steps GROUP BY ALL
)
SELECT * FROM counts
