-- Every staged feature against all 24 hours of the day.
WITH staged AS (
    SELECT timezone('UTC', window_start) AS window_start,
           trim(user_id) AS user_id,
           lower(trim(feature)) AS feature,
           CAST(event_count AS INTEGER) AS event_count
    FROM usage_hourly
    WHERE window_start IS NOT NULL AND user_id IS NOT NULL AND feature IS NOT NULL
      AND event_count IS NOT NULL AND event_count > 0 AND event_count <= 1000
),
sums AS (
    SELECT feature, CAST(hour(window_start) AS INTEGER) AS hour_of_day, CAST(sum(event_count) AS BIGINT) AS event_count
    FROM staged GROUP BY ALL
),
grid AS (
    SELECT f.feature, CAST(h.range AS INTEGER) AS hour_of_day
    FROM (SELECT DISTINCT feature FROM staged) f CROSS JOIN range(24) h
)
SELECT g.feature, g.hour_of_day, coalesce(s.event_count, 0) AS event_count
FROM grid g LEFT JOIN sums s ON s.feature = g.feature AND s.hour_of_day = g.hour_of_day
