-- Users active in the 30 days before a date, and whether the 30 days after it are empty.
WITH staged AS (
    SELECT timezone('UTC', window_start) AS used_at, trim(user_id) AS user_id, event_count
    FROM usage_hourly
    WHERE window_start IS NOT NULL AND user_id IS NOT NULL AND feature IS NOT NULL
      AND event_count IS NOT NULL AND event_count > 0 AND event_count <= 1000
),
dates AS (SELECT unnest([DATE '2024-02-01', DATE '2024-03-01']) AS as_of)
SELECT as_of, user_id, max(used_at) AS last_use, CAST(sum(event_count) AS BIGINT) AS events_before,
       NOT EXISTS (SELECT 1 FROM staged l WHERE l.user_id = s.user_id AND l.used_at >= as_of AND l.used_at < as_of + INTERVAL 30 DAY) AS churned
FROM staged s JOIN dates ON used_at >= as_of - INTERVAL 30 DAY AND used_at < as_of
GROUP BY as_of, user_id
