-- Every range of days joined with its usage.
WITH staged AS (
    SELECT CAST(timezone('UTC', window_start) AS DATE) AS day, trim(user_id) AS user_id, lower(trim(feature)) AS feature, sum(event_count) AS events
    FROM usage_hourly
    WHERE window_start IS NOT NULL AND user_id IS NOT NULL AND feature IS NOT NULL AND event_count > 0 AND event_count <= 1000
    GROUP BY ALL
),
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-01-01', DATE '2024-04-01', INTERVAL 1 DAY) AS t(d))
SELECT a.day AS range_start, b.day AS range_end, feature, count(DISTINCT user_id) AS unique_users, CAST(sum(events) AS BIGINT) AS total_events
FROM days a JOIN days b ON a.day <= b.day JOIN staged ON staged.day BETWEEN a.day AND b.day
GROUP BY ALL
