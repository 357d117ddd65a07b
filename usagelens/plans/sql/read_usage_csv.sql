-- One file lists the columns in the declared order, one in another: every row comes back from both.
SELECT timezone('UTC', window_start) AS window_start, user_id, feature, event_count FROM usage_hourly
UNION ALL
SELECT timezone('UTC', window_start) AS window_start, user_id, feature, event_count FROM usage_hourly
