-- Hours with rows that arrived more than six hours late: counts before and after adding them.
WITH rows_by_hour AS (
    SELECT date_trunc('hour', timezone('UTC', "timestamp")) AS window_start,
           received_at - "timestamp" > INTERVAL 6 HOUR AS late
    FROM app_events WHERE "timestamp" IS NOT NULL
)
SELECT window_start, count(*) FILTER (NOT late) AS events_before, count(*) FILTER (late) AS late_events, count(*) AS events_after
FROM rows_by_hour GROUP BY window_start HAVING count(*) FILTER (late) > 0
