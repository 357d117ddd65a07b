-- Summary statistics of span durations; quartiles interpolated at p(n-1).
WITH staged AS (
    SELECT timezone('UTC', window_start) AS window_start,
           trim(user_id) AS user_id,
           lower(trim(feature)) AS feature,
           CAST(event_count AS INTEGER) AS event_count
    FROM usage_hourly
    WHERE window_start IS NOT NULL AND user_id IS NOT NULL AND feature IS NOT NULL
      AND event_count IS NOT NULL AND event_count > 0 AND event_count <= 1000
),
spans AS (
    SELECT user_id, min(window_start) AS session_start, max(window_start) AS session_end,
           count(DISTINCT feature) AS feature_count,
           CAST(sum(event_count) AS BIGINT) AS total_events,
           count(*) AS hourly_periods_active,
           (epoch_us(max(window_start)) - epoch_us(min(window_start))) / 3600000000.0 AS session_duration_hours
    FROM staged GROUP BY user_id
),
mode_row AS (
    SELECT session_duration_hours AS mode_hours FROM spans
    GROUP BY session_duration_hours ORDER BY count(*) DESC, session_duration_hours LIMIT 1
),
stats AS (
    SELECT count(*) AS n_spans, avg(session_duration_hours) AS mean_hours,
           quantile_cont(session_duration_hours, 0.5) AS median_hours,
           stddev_samp(session_duration_hours) AS std_hours,
           min(session_duration_hours) AS min_hours, max(session_duration_hours) AS max_hours,
           quantile_cont(session_duration_hours, 0.25) AS q1_hours,
           quantile_cont(session_duration_hours, 0.75) AS q3_hours
    FROM spans
)
SELECT n_spans, mean_hours, median_hours, (SELECT mode_hours FROM mode_row) AS mode_hours,
       std_hours, min_hours, max_hours, q1_hours, q3_hours
FROM stats
