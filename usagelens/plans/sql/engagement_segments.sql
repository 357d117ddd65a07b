-- Users per engagement segment.
WITH staged AS (
    SELECT timezone('UTC', window_start) AS window_start,
           trim(user_id) AS user_id,
           lower(trim(feature)) AS feature,
           CAST(event_count AS INTEGER) AS event_count
    FROM usage_hourly
    WHERE window_start IS NOT NULL AND user_id IS NOT NULL AND feature IS NOT NULL
      AND event_count IS NOT NULL AND event_count > 0 AND event_count <= 1000
),
per_user AS (SELECT user_id, count(DISTINCT feature) AS f, sum(event_count) AS e FROM staged GROUP BY user_id)
SELECT CASE WHEN f >= 5 AND e >= 20 THEN 'Power User'
            WHEN f >= 3 AND e >= 10 THEN 'Active User'
            WHEN f >= 2 AND e >= 5 THEN 'Regular User'
            ELSE 'Casual User' END AS segment,
       count(*) AS users
FROM per_user GROUP BY 1
