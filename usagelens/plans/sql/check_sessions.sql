-- Spans over stored rows with negative durations or zero events, if any.
WITH spans AS (
    SELECT user_id, sum(event_count) AS total_events,
           (epoch_us(max(window_start)) - epoch_us(min(window_start))) / 3600000000.0 AS hours
    FROM usage_hourly WHERE user_id IS NOT NULL AND window_start IS NOT NULL GROUP BY user_id
),
r AS (
    SELECT count(*) AS total_records, count(*) FILTER (WHERE hours < 0) AS invalid_durations,
           count(*) FILTER (WHERE total_events = 0) AS zero_event_sessions
    FROM spans
)
SELECT 'user_activity_span' AS table_name, total_records, invalid_durations, zero_event_sessions
FROM r WHERE invalid_durations > 0 OR zero_event_sessions > 0
