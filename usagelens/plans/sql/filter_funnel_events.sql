-- Funnel step rows in February 2024.
SELECT funnel_type, user_id, funnel_step, timezone('UTC', "timestamp") AS "timestamp", step_order, feature_name, workflow_id
FROM funnel_steps
WHERE timezone('UTC', "timestamp") >= TIMESTAMP '2024-02-01 00:00:00'
  AND timezone('UTC', "timestamp") < TIMESTAMP '2024-03-01 00:00:00'
