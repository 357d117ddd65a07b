-- Span durations in 20 equal-width bins.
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
vals AS (SELECT CAST(session_duration_hours AS DOUBLE) AS v FROM spans),
edges AS (SELECT min(v) AS lo, max(v) AS hi, CASE WHEN min(v) = max(v) THEN 1 ELSE 20 END AS nb FROM vals),
binned AS (
    SELECT CAST(CASE WHEN e.nb = 1 THEN 1
                ELSE least(greatest(floor((v.v - e.lo) / ((e.hi - e.lo) / e.nb)) + 1, 1), e.nb) END AS INTEGER) AS bin
    FROM vals v, edges e
),
counts AS (SELECT bin, count(*) AS c FROM binned GROUP BY bin),
bins AS (
    SELECT CAST(r.range AS INTEGER) AS bin, e.lo, e.hi, e.nb FROM edges e, range(1, 21) r
    WHERE r.range <= e.nb AND e.lo IS NOT NULL
)
SELECT b.bin,
       b.lo + (b.bin - 1) * ((b.hi - b.lo) / b.nb) AS bin_start,
       CASE WHEN b.bin = b.nb THEN b.hi ELSE b.lo + b.bin * ((b.hi - b.lo) / b.nb) END AS bin_end,
       coalesce(c.c, 0) AS spans
FROM bins b LEFT JOIN counts c ON c.bin = b.bin
