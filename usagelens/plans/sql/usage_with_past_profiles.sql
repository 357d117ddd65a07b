-- The registration with the latest date up to each hour; of several on one date the largest by its columns counts.
WITH staged AS (
    SELECT timezone('UTC', window_start) AS window_start, trim(user_id) AS user_id, lower(trim(feature)) AS feature, event_count
    FROM usage_hourly
    WHERE window_start IS NOT NULL AND user_id IS NOT NULL AND feature IS NOT NULL AND event_count > 0 AND event_count <= 1000
),
daily AS (
    SELECT user_id, join_date,
           first(struct_pack(subscription_tier, trial_end_date, region, is_active)
                 ORDER BY subscription_tier DESC NULLS LAST, trial_end_date DESC NULLS LAST, region DESC NULLS LAST, is_active DESC NULLS LAST) AS p
    FROM registrations WHERE join_date IS NOT NULL GROUP BY ALL
)
SELECT s.*, join_date AS registered_on, p.subscription_tier AS subscription_tier,
       CASE WHEN join_date IS NULL THEN NULL WHEN p.subscription_tier = 'premium' THEN 'Premium' WHEN p.trial_end_date IS NULL THEN 'Free' ELSE 'Trial' END AS user_segment,
       p.region AS region, p.is_active AS is_active
FROM staged s ASOF LEFT JOIN daily d ON s.user_id = d.user_id AND s.window_start >= d.join_date
