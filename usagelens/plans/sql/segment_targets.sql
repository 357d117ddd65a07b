-- Adoption per feature for every combination of segment columns.
WITH staged AS (
    SELECT DISTINCT trim(user_id) AS user_id, lower(trim(feature)) AS feature
    FROM usage_hourly
    WHERE window_start IS NOT NULL AND user_id IS NOT NULL AND feature IS NOT NULL AND event_count > 0 AND event_count <= 1000
),
profiles AS (
    SELECT user_id, gender, region,
           CASE WHEN subscription_tier = 'premium' THEN 'Premium' WHEN trial_end_date IS NULL THEN 'Free' ELSE 'Trial' END AS user_segment
    FROM registrations
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY join_date DESC NULLS LAST, gender DESC NULLS LAST) = 1
),
counted AS (
    SELECT f.feature, concat_ws(',', CASE WHEN grouping(user_segment) = 0 THEN 'user_segment' END,
                                CASE WHEN grouping(region) = 0 THEN 'region' END, CASE WHEN grouping(gender) = 0 THEN 'gender' END) AS grouped_by,
           user_segment, region, gender, count(*) AS users, count(s.user_id) AS adopters
    FROM (SELECT DISTINCT feature FROM staged) f CROSS JOIN profiles p LEFT JOIN staged s ON s.user_id = p.user_id AND s.feature = f.feature
    GROUP BY f.feature, CUBE (user_segment, region, gender)
)
SELECT *, users - adopters AS remaining_users, adopters / users AS adoption_rate,
       (adopters / users) / nullif(max(CASE WHEN grouped_by = '' THEN adopters / users END) OVER (PARTITION BY feature), 0) AS lift
FROM counted
