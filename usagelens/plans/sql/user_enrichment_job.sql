-- The users dimension as of 2024-04-01, one row per registration row.
SELECT user_id, gender,
       CAST(date_diff('day', birth_date, DATE '2024-04-01') AS DOUBLE) / 365 AS age,
       CASE WHEN subscription_tier = 'premium' THEN 'Premium'
            WHEN trial_end_date IS NULL THEN 'Free' ELSE 'Trial' END AS user_segment,
       region, join_date, is_active,
       CAST(date_diff('day', join_date, DATE '2024-04-01') AS INTEGER) AS tenure_days
FROM registrations
