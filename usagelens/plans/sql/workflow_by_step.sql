-- Users per workflow attempt and step.
SELECT workflow_id, funnel_step, count(DISTINCT user_id) AS unique_users
FROM funnel_steps WHERE funnel_type = 'workflow_completion' GROUP BY ALL
