-- Distinct users per day, and over the 7 and 30 days ending with it.
WITH days AS (
    SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2024-01-01', DATE '2024-03-31', INTERVAL 1 DAY) AS s(d)
),
active AS (
    SELECT DISTINCT user_id, CAST(timezone('UTC', "timestamp") AS DATE) AS used
    FROM app_events WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL
)
SELECT day,
       count(DISTINCT CASE WHEN used = day THEN user_id END) AS daily_users,
       count(DISTINCT CASE WHEN used > day - 7 THEN user_id END) AS weekly_users,
       count(DISTINCT user_id) AS monthly_users,
       count(DISTINCT CASE WHEN used = day THEN user_id END) / nullif(count(DISTINCT user_id), 0) AS stickiness
FROM days LEFT JOIN active ON used <= day AND used > day - 30
GROUP BY day
