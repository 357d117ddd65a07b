-- Per adopted feature: users and distinct steps.
SELECT feature_name, count(DISTINCT user_id) AS unique_users, count(DISTINCT funnel_step) AS distinct_steps
FROM funnel_steps WHERE funnel_type = 'feature_adoption' GROUP BY feature_name
