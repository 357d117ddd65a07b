-- The raw events, unchanged.
SELECT event_id, user_id, event, feature, timezone('UTC', "timestamp") AS "timestamp",
       timezone('UTC', received_at) AS received_at, topic
FROM app_events
