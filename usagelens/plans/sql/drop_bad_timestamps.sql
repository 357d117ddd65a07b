-- Payload events whose text time parses in an accepted form.
WITH parsed AS (
    SELECT CASE WHEN regexp_full_match(event_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}Z?')
                THEN try_strptime(replace(rtrim(event_timestamp, 'Z'), 'T', ' '), '%Y-%m-%d %H:%M:%S')
           END AS ts,
           user_id, event_payload
    FROM payload_events
)
SELECT CAST(ts AS TIMESTAMP) AS event_timestamp, user_id, event_payload
FROM parsed
WHERE ts IS NOT NULL
