-- Arrival lag and late flag (more than six hours, or no event time).
SELECT event_id, user_id, feature, timezone('UTC', "timestamp") AS "timestamp", timezone('UTC', received_at) AS received_at,
       (epoch_us(received_at) - epoch_us("timestamp")) / 1000000.0 AS lag_seconds,
       coalesce((epoch_us(received_at) - epoch_us("timestamp")) / 1000000.0 > 21600, true) AS is_late
FROM app_events
