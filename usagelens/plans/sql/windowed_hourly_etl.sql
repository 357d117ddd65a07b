-- One-hour tumbling counts per user and feature over events with a time.
SELECT user_id, feature, date_trunc('hour', timezone('UTC', "timestamp")) AS window_start,
       date_trunc('hour', timezone('UTC', "timestamp")) + INTERVAL 1 HOUR AS window_end, count(*) AS event_count
FROM app_events WHERE "timestamp" IS NOT NULL
GROUP BY ALL
