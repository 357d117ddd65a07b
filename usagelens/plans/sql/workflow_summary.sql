-- Per workflow attempt: users and distinct steps.
SELECT workflow_id, count(DISTINCT user_id) AS unique_users, count(DISTINCT funnel_step) AS distinct_steps
FROM funnel_steps WHERE funnel_type = 'workflow_completion' GROUP BY workflow_id
