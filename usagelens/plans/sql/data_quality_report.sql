-- All checks as one report.
WITH u AS (
    SELECT count(*) AS total,
           count(*) FILTER (WHERE window_start IS NULL) AS nn_ws,
           count(*) FILTER (WHERE event_count IS NULL) AS nn_ec,
           count(*) FILTER (WHERE event_count < 1 OR event_count > 1000) AS rng,
           count(*) FILTER (WHERE user_id IS NOT NULL AND NOT EXISTS
                            (SELECT 1 FROM registrations r WHERE r.user_id = usage_hourly.user_id)) AS orphans
    FROM usage_hourly
),
per_user AS (SELECT user_id, count(*) AS n FROM registrations GROUP BY user_id),
r AS (
    SELECT (SELECT count(*) FROM registrations) AS total,
           (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM per_user WHERE user_id IS NOT NULL AND n > 1) AS dup,
           (SELECT count(*) FROM registrations WHERE subscription_tier IS NOT NULL
                AND subscription_tier NOT IN ('Premium', 'Free', 'Trial', 'Enterprise')) AS bad
),
g AS (
    SELECT count(*) AS n,
           count(*) FILTER (WHERE event_id IS NULL) AS n_event_id,
           count(*) FILTER (WHERE user_id IS NULL) AS n_user_id,
           count(*) FILTER (WHERE event IS NULL) AS n_event,
           count(*) FILTER (WHERE feature IS NULL) AS n_feature,
           count(*) FILTER (WHERE "timestamp" IS NULL) AS n_timestamp,
           count(*) FILTER (WHERE received_at IS NULL) AS n_received_at,
           count(*) FILTER (WHERE topic IS NULL) AS n_topic,
           count(DISTINCT event_id) AS keys
    FROM app_events
),
gate AS (
    SELECT 'gate:null_rate:event_id' AS check_name, n_event_id AS failing, n AS total, 0.05 AS t FROM g
    UNION ALL SELECT 'gate:null_rate:user_id', n_user_id, n, 0.05 FROM g
    UNION ALL SELECT 'gate:null_rate:event', n_event, n, 0.05 FROM g
    UNION ALL SELECT 'gate:null_rate:feature', n_feature, n, 0.05 FROM g
    UNION ALL SELECT 'gate:null_rate:timestamp', n_timestamp, n, 0.05 FROM g
    UNION ALL SELECT 'gate:null_rate:received_at', n_received_at, n, 0.05 FROM g
    UNION ALL SELECT 'gate:null_rate:topic', n_topic, n, 0.05 FROM g
    UNION ALL SELECT 'gate:duplicate_rate', n - keys, n, 0.01 FROM g
)
SELECT 'not_null:window_start' AS check_name, 'usage_hourly' AS table_name, nn_ws AS failing, total, nn_ws = 0 AS passed FROM u
UNION ALL SELECT 'not_null:event_count', 'usage_hourly', nn_ec, total, nn_ec = 0 FROM u
UNION ALL SELECT 'range:event_count', 'usage_hourly', rng, total, rng = 0 FROM u
UNION ALL SELECT 'relationship:user_id', 'usage_hourly', orphans, total, orphans = 0 FROM u
UNION ALL SELECT 'unique:user_id', 'registrations', dup, total, dup = 0 FROM r
UNION ALL SELECT 'accepted:subscription_tier', 'registrations', bad, total, bad = 0 FROM r
UNION ALL SELECT check_name, 'app_events', failing, total, CASE WHEN total > 0 THEN failing / total <= t ELSE true END FROM gate
