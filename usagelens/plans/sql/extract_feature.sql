-- Feature named in the payload by the pattern rule.
SELECT event_timestamp, user_id, event_payload,
       regexp_extract(event_payload, '"feature":"([^"]*)"', 1) AS feature
FROM payload_events
