-- Sessions split by more than 30 minutes of inactivity, at least 3 events.
WITH ev AS (
    SELECT user_id, timezone('UTC', "timestamp") AS ts, feature
    FROM app_events WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL
),
marked AS (
    SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new_session
    FROM ev WINDOW w AS (PARTITION BY user_id ORDER BY ts)
),
numbered AS (
    SELECT *, sum(new_session) OVER (PARTITION BY user_id ORDER BY ts, new_session DESC
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
    FROM marked
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, CAST(min(ts) AS DATE) AS session_date,
       count(*) AS event_count, count(DISTINCT feature) AS feature_count,
       (epoch_us(max(ts)) - epoch_us(min(ts))) / 3600000000.0 AS session_duration_hours
FROM numbered GROUP BY user_id, sid
HAVING count(*) >= 3
