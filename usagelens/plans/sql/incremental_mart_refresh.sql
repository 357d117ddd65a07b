-- After each run the marts equal a full build over all events received before its cutoff.
WITH cutoffs AS (
    SELECT unnest([TIMESTAMP '2024-02-15', TIMESTAMP '2024-03-15', TIMESTAMP '2024-04-03']) AS cutoff
),
hourly AS (
    SELECT cutoff, date_trunc('hour', timezone('UTC', "timestamp")) AS window_start, user_id, feature, count(*) AS event_count
    FROM app_events JOIN cutoffs ON timezone('UTC', received_at) < cutoff
    WHERE "timestamp" IS NOT NULL AND user_id IS NOT NULL AND feature IS NOT NULL
    GROUP BY ALL
),
totals AS (
    SELECT cutoff, lower(trim(feature)) AS feature, CAST(sum(event_count) AS BIGINT) AS total_events, count(DISTINCT trim(user_id)) AS unique_users
    FROM hourly
    WHERE event_count <= 1000
    GROUP BY ALL
)
SELECT cutoff, feature, total_events, unique_users,
       ((200 * total_events + unique_users) // (2 * unique_users)) / 100 AS events_per_user,
       CAST(row_number() OVER (PARTITION BY cutoff ORDER BY total_events DESC, feature ASC) AS INTEGER) AS rank,
       ((20000 * total_events + sum(total_events) OVER (PARTITION BY cutoff)) // (2 * sum(total_events) OVER (PARTITION BY cutoff))) / 100 AS percentage_of_total
FROM totals
