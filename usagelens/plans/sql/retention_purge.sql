-- Raw events at or after 2024-01-16 00:00 UTC (90 days before 2024-04-15).
SELECT event_id, user_id, event, feature, timezone('UTC', "timestamp") AS "timestamp",
       timezone('UTC', received_at) AS received_at, topic
FROM app_events
WHERE timezone('UTC', "timestamp") >= TIMESTAMP '2024-01-16 00:00:00'
