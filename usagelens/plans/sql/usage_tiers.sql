-- Users and share per feature-breadth tier; all three tiers present.
WITH staged AS (
    SELECT timezone('UTC', window_start) AS window_start,
           trim(user_id) AS user_id,
           lower(trim(feature)) AS feature,
           CAST(event_count AS INTEGER) AS event_count
    FROM usage_hourly
    WHERE window_start IS NOT NULL AND user_id IS NOT NULL AND feature IS NOT NULL
      AND event_count IS NOT NULL AND event_count > 0 AND event_count <= 1000
),
per_user AS (SELECT user_id, count(DISTINCT feature) AS f FROM staged GROUP BY user_id),
tiers(tier, lo, hi) AS (VALUES ('Light Usage (1-2 features)', 1, 2), ('Medium Usage (3-5 features)', 3, 5),
                               ('Heavy Usage (6+ features)', 6, 1000000000)),
total AS (SELECT count(*) AS n FROM per_user)
SELECT t.tier, count(p.user_id) AS users,
       CASE WHEN (SELECT n FROM total) > 0 THEN 100.0 * count(p.user_id) / (SELECT n FROM total) ELSE 0.0 END AS percentage
FROM tiers t LEFT JOIN per_user p ON p.f BETWEEN t.lo AND t.hi
GROUP BY t.tier
