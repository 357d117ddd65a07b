-- Top 10 features with mean and sample deviation rounded half even.
WITH staged AS (
    SELECT timezone('UTC', window_start) AS window_start,
           trim(user_id) AS user_id,
           lower(trim(feature)) AS feature,
           CAST(event_count AS INTEGER) AS event_count
    FROM usage_hourly
    WHERE window_start IS NOT NULL AND user_id IS NOT NULL AND feature IS NOT NULL
      AND event_count IS NOT NULL AND event_count > 0 AND event_count <= 1000
)
SELECT feature, CAST(sum(event_count) AS BIGINT) AS total_events,
       round_even(avg(event_count), 2) AS mean_events,
       round_even(stddev_samp(event_count), 2) AS std_events,
       count(DISTINCT user_id) AS unique_users
FROM staged
GROUP BY feature
ORDER BY total_events DESC, feature
LIMIT 10
