-- Users per adopted feature and step.
SELECT feature_name, funnel_step, count(DISTINCT user_id) AS unique_users
FROM funnel_steps WHERE funnel_type = 'feature_adoption' GROUP BY ALL
