-- Mean hourly count of the top 10 users on the top 5 features.
WITH staged AS (
    SELECT timezone('UTC', window_start) AS window_start,
           trim(user_id) AS user_id,
           lower(trim(feature)) AS feature,
           CAST(event_count AS INTEGER) AS event_count
    FROM usage_hourly
    WHERE window_start IS NOT NULL AND user_id IS NOT NULL AND feature IS NOT NULL
      AND event_count IS NOT NULL AND event_count > 0 AND event_count <= 1000
),
tu AS (SELECT user_id FROM staged GROUP BY user_id ORDER BY sum(event_count) DESC, user_id LIMIT 10),
tf AS (SELECT feature FROM staged GROUP BY feature ORDER BY sum(event_count) DESC, feature LIMIT 5),
cells AS (
    SELECT user_id, feature, avg(event_count) AS m FROM staged
    WHERE user_id IN (SELECT user_id FROM tu) AND feature IN (SELECT feature FROM tf)
    GROUP BY ALL
),
grid AS (SELECT DISTINCT c.user_id, tf.feature FROM cells c, tf)
SELECT g.user_id, g.feature, coalesce(c.m, 0.0) AS mean_event_count
FROM grid g LEFT JOIN cells c ON c.user_id = g.user_id AND c.feature = g.feature
