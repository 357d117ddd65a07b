-- Top 10 stored features by hourly rows; NULL last on ties.
SELECT feature, count(*) AS hourly_events
FROM usage_hourly
GROUP BY feature
ORDER BY hourly_events DESC, feature ASC NULLS LAST
LIMIT 10
