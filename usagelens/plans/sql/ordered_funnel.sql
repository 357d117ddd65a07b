-- First qualifying arrival per user and step; each step needs a qualifying
-- predecessor strictly earlier in (timestamp, event_id) and within the gap.
WITH ev AS (
    SELECT user_id, timezone('UTC', "timestamp") AS ts, event_id, event
    FROM app_events WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL
),
o1 AS (SELECT * FROM ev WHERE event = 'signup'),
o2 AS (SELECT e.* FROM ev e WHERE e.event = 'email_verify' AND EXISTS (
    SELECT 1 FROM o1 p WHERE p.user_id = e.user_id AND (p.ts < e.ts OR (p.ts = e.ts AND p.event_id < e.event_id))
      AND e.ts - p.ts <= INTERVAL 7 DAY)),
o3 AS (SELECT e.* FROM ev e WHERE e.event = 'profile_setup' AND EXISTS (
    SELECT 1 FROM o2 p WHERE p.user_id = e.user_id AND (p.ts < e.ts OR (p.ts = e.ts AND p.event_id < e.event_id))
      AND e.ts - p.ts <= INTERVAL 7 DAY)),
o4 AS (SELECT e.* FROM ev e WHERE e.event = 'first_login' AND EXISTS (
    SELECT 1 FROM o3 p WHERE p.user_id = e.user_id AND (p.ts < e.ts OR (p.ts = e.ts AND p.event_id < e.event_id))
      AND e.ts - p.ts <= INTERVAL 7 DAY)),
a1 AS (SELECT * FROM ev WHERE event = 'feature_discovery'),
a2 AS (SELECT e.* FROM ev e WHERE e.event = 'feature_click' AND EXISTS (
    SELECT 1 FROM a1 p WHERE p.user_id = e.user_id AND (p.ts < e.ts OR (p.ts = e.ts AND p.event_id < e.event_id))
      AND e.ts - p.ts <= INTERVAL 30 DAY)),
a3 AS (SELECT e.* FROM ev e WHERE e.event = 'feature_use' AND EXISTS (
    SELECT 1 FROM a2 p WHERE p.user_id = e.user_id AND (p.ts < e.ts OR (p.ts = e.ts AND p.event_id < e.event_id))
      AND e.ts - p.ts <= INTERVAL 30 DAY)),
reached AS (
    SELECT 'onboarding' AS funnel_type, 1 AS step_order, * FROM o1
    UNION ALL SELECT 'onboarding', 2, * FROM o2
    UNION ALL SELECT 'onboarding', 3, * FROM o3
    UNION ALL SELECT 'onboarding', 4, * FROM o4
    UNION ALL SELECT 'feature_adoption', 1, * FROM a1
    UNION ALL SELECT 'feature_adoption', 2, * FROM a2
    UNION ALL SELECT 'feature_adoption', 3, * FROM a3
)
SELECT funnel_type, user_id, CAST(step_order AS INTEGER) AS step_order, event AS step_name, min(ts) AS first_reached
FROM reached GROUP BY ALL
