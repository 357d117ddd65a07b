-- Payload events -> hourly counts -> staging -> ranking.
WITH parsed AS (
    SELECT date_trunc('hour', CASE WHEN regexp_full_match(event_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}Z?')
                THEN try_strptime(replace(rtrim(event_timestamp, 'Z'), 'T', ' '), '%Y-%m-%d %H:%M:%S') END) AS window_start,
           user_id,
           regexp_extract(event_payload, '"feature":"([^"]*)"', 1) AS feature
    FROM payload_events
),
hourly AS (
    SELECT window_start, user_id, feature, count(*) AS event_count FROM parsed GROUP BY ALL
),
staged AS (
    SELECT window_start, trim(user_id) AS user_id, lower(trim(feature)) AS feature, event_count
    FROM hourly
    WHERE window_start IS NOT NULL AND user_id IS NOT NULL AND feature IS NOT NULL
      AND event_count > 0 AND event_count <= 1000
),
popularity AS (
    SELECT feature,
           CAST(sum(event_count) AS BIGINT) AS total_events,
           count(DISTINCT user_id) AS unique_users,
           count(DISTINCT CAST(window_start AS DATE)) AS active_days,
           avg(event_count) AS avg_events_per_occurrence
    FROM staged
    GROUP BY feature
)
SELECT feature, total_events, unique_users,
       ((200 * total_events + unique_users) // (2 * unique_users)) / 100 AS events_per_user,
       CAST(row_number() OVER (ORDER BY total_events DESC, feature ASC) AS INTEGER) AS rank,
       ((20000 * total_events + sum(total_events) OVER ()) // (2 * sum(total_events) OVER ())) / 100 AS percentage_of_total
FROM popularity
