-- Sessions over the events received before each cutoff; stored_since is the first of the last
-- uninterrupted cutoffs at which a session had its final values.
WITH cutoffs(cutoff, n) AS (VALUES (TIMESTAMP '2024-02-15', 1), (TIMESTAMP '2024-03-15', 2), (TIMESTAMP '2024-04-03', 3)),
ev AS (
    SELECT n, cutoff, user_id, timezone('UTC', "timestamp") AS ts, feature
    FROM app_events JOIN cutoffs ON timezone('UTC', received_at) < cutoff
    WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL
),
marked AS (
    SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new_session
    FROM ev WINDOW w AS (PARTITION BY n, user_id ORDER BY ts)
),
numbered AS (
    SELECT *, sum(new_session) OVER (PARTITION BY n, user_id ORDER BY ts, new_session DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
    FROM marked
),
sessions AS (
    SELECT n, cutoff, user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS event_count, count(DISTINCT feature) AS feature_count
    FROM numbered GROUP BY n, cutoff, user_id, sid HAVING count(*) >= 3
),
runs AS (
    SELECT *, n - row_number() OVER (PARTITION BY user_id, session_start, session_end, event_count, feature_count ORDER BY n) AS run FROM sessions
)
SELECT user_id, session_start, session_end, CAST(session_start AS DATE) AS session_date, event_count, feature_count,
       (epoch_us(session_end) - epoch_us(session_start)) / 3600000000.0 AS session_duration_hours, min(cutoff) AS stored_since
FROM runs
GROUP BY user_id, session_start, session_end, event_count, feature_count, run
HAVING max(n) = 3
