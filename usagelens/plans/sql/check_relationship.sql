-- Hourly usage by user ids with no registration.
SELECT user_id, count(*) AS orphan_rows FROM usage_hourly u
WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM registrations r WHERE r.user_id = u.user_id)
GROUP BY user_id
