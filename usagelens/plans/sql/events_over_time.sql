-- Staged events per UTC day.
WITH staged AS (
    SELECT timezone('UTC', window_start) AS window_start,
           trim(user_id) AS user_id,
           lower(trim(feature)) AS feature,
           CAST(event_count AS INTEGER) AS event_count
    FROM usage_hourly
    WHERE window_start IS NOT NULL AND user_id IS NOT NULL AND feature IS NOT NULL
      AND event_count IS NOT NULL AND event_count > 0 AND event_count <= 1000
)
SELECT CAST(date_trunc('day', window_start) AS TIMESTAMP) AS period_start,
       CAST(sum(event_count) AS BIGINT) AS event_count
FROM staged
GROUP BY ALL
