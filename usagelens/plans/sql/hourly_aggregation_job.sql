-- Payload events counted per parsed hour, exact user and extracted feature.
WITH parsed AS (
    SELECT CAST(date_trunc('hour', CASE WHEN regexp_full_match(event_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}Z?')
                THEN try_strptime(replace(rtrim(event_timestamp, 'Z'), 'T', ' '), '%Y-%m-%d %H:%M:%S') END) AS TIMESTAMP) AS window_start,
           user_id,
           regexp_extract(event_payload, '"feature":"([^"]*)"', 1) AS feature
    FROM payload_events
)
SELECT window_start, user_id, feature, count(*) AS event_count FROM parsed GROUP BY ALL
