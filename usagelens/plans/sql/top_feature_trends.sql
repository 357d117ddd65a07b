-- Daily events of the three overall top features.
WITH staged AS (
    SELECT timezone('UTC', window_start) AS window_start,
           trim(user_id) AS user_id,
           lower(trim(feature)) AS feature,
           CAST(event_count AS INTEGER) AS event_count
    FROM usage_hourly
    WHERE window_start IS NOT NULL AND user_id IS NOT NULL AND feature IS NOT NULL
      AND event_count IS NOT NULL AND event_count > 0 AND event_count <= 1000
),
top AS (
    SELECT feature FROM staged GROUP BY feature ORDER BY sum(event_count) DESC, feature LIMIT 3
)
SELECT CAST(date_trunc('day', window_start) AS TIMESTAMP) AS period_start, feature,
       CAST(sum(event_count) AS BIGINT) AS event_count
FROM staged WHERE feature IN (SELECT feature FROM top)
GROUP BY ALL
