-- Each event and the same user's next one, if at most 30 minutes later.
WITH once AS (
    SELECT DISTINCT event_id, user_id, feature, "timestamp" AS happened
    FROM app_events WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL AND feature IS NOT NULL
),
steps AS (
    SELECT user_id, feature AS from_feature, happened,
           lead(feature) OVER w AS to_feature, lead(happened) OVER w AS next_at
    FROM once WINDOW w AS (PARTITION BY user_id ORDER BY happened, event_id)
)
SELECT from_feature, to_feature, count(*) AS transitions, count(DISTINCT user_id) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY from_feature) AS share
FROM steps WHERE next_at - happened <= INTERVAL 30 MINUTE
GROUP BY from_feature, to_feature
