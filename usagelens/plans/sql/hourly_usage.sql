-- Raw events counted per UTC hour, user and feature; NULL keys are groups.
SELECT date_trunc('hour', timezone('UTC', "timestamp")) AS window_start,
       user_id, feature, count(*) AS event_count
FROM app_events
GROUP BY ALL
