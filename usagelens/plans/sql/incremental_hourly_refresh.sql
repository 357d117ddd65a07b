-- Equals a full hourly recompute over events received before 2024-04-03.
SELECT date_trunc('hour', timezone('UTC', "timestamp")) AS window_start, user_id, feature, count(*) AS event_count
FROM app_events
WHERE "timestamp" IS NOT NULL AND timezone('UTC', received_at) < TIMESTAMP '2024-04-03 00:00:00'
GROUP BY ALL
