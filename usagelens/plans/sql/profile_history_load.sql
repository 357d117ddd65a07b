-- Each load compares the latest registration before its date with the version stored last.
-- A user's latest registrations may tie; this statement takes any of them.
WITH loads AS (
    SELECT make_date(y, m, 1) AS load_date FROM range(2021, 2026) AS t(y), (VALUES (1), (7)) AS h(m)
    WHERE make_date(y, m, 1) BETWEEN DATE '2021-07-01' AND DATE '2025-01-01'
),
seen AS (
    SELECT load_date, user_id,
           arg_max(struct_pack(gender, birth_date, join_date, subscription_tier, trial_end_date, region, is_active), join_date) AS p
    FROM registrations JOIN loads ON join_date < load_date
    GROUP BY ALL
),
changes AS (
    SELECT *, lag(p) OVER (PARTITION BY user_id ORDER BY load_date) AS before FROM seen
)
SELECT user_id, p.*, load_date AS valid_from, lead(load_date) OVER (PARTITION BY user_id ORDER BY load_date) AS valid_to
FROM changes
WHERE before IS NULL OR before IS DISTINCT FROM p
