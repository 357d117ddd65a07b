-- Null rates per column and duplicate event_id rate of the raw events.
WITH c AS (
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
rates AS (
    SELECT 'null_rate:event_id' AS check_name, n_event_id AS bad, n, 0.05 AS threshold FROM c
    UNION ALL SELECT 'null_rate:user_id', n_user_id, n, 0.05 FROM c
    UNION ALL SELECT 'null_rate:event', n_event, n, 0.05 FROM c
    UNION ALL SELECT 'null_rate:feature', n_feature, n, 0.05 FROM c
    UNION ALL SELECT 'null_rate:timestamp', n_timestamp, n, 0.05 FROM c
    UNION ALL SELECT 'null_rate:received_at', n_received_at, n, 0.05 FROM c
    UNION ALL SELECT 'null_rate:topic', n_topic, n, 0.05 FROM c
    UNION ALL SELECT 'duplicate_rate', n - keys, n, 0.01 FROM c
)
SELECT check_name, CASE WHEN n > 0 THEN bad / n ELSE 0.0 END AS value, CAST(threshold AS DOUBLE) AS threshold,
       CASE WHEN n > 0 THEN bad / n ELSE 0.0 END <= threshold AS passed
FROM rates
