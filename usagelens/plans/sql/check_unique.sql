-- Registered user ids occurring more than once.
SELECT user_id, count(*) AS occurrences FROM registrations
WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1
