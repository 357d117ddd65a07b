-- Stored hourly rows per user and feature.
SELECT user_id, feature, count(*) AS hourly_events
FROM usage_hourly
GROUP BY ALL
