-- Row counts of the eight tables the mart build writes.
WITH staged AS (
    SELECT timezone('UTC', window_start) AS window_start, trim(user_id) AS user_id, lower(trim(feature)) AS feature
    FROM usage_hourly
    WHERE window_start IS NOT NULL AND user_id IS NOT NULL AND feature IS NOT NULL
      AND event_count IS NOT NULL AND event_count > 0 AND event_count <= 1000
)
SELECT 'stg_usage' AS table_name, count(*) AS row_count FROM staged
UNION ALL SELECT 'int_feature_popularity', count(DISTINCT feature) FROM staged
UNION ALL SELECT 'int_usage_by_time', count(*) FROM (SELECT DISTINCT date_trunc('hour', window_start), user_id, feature FROM staged)
UNION ALL SELECT 'int_user_feature_matrix', count(*) FROM (SELECT DISTINCT user_id, feature FROM staged)
UNION ALL SELECT 'int_user_sessions', count(DISTINCT user_id) FROM staged
UNION ALL SELECT 'int_funnel_conversions', count(*) FROM (SELECT DISTINCT funnel_type, funnel_step, step_order FROM funnel_steps)
UNION ALL SELECT 'mart_dashboard_overview', 1
UNION ALL SELECT 'mart_top_features', count(DISTINCT feature) FROM staged
