-- One sentence per distinct event with user, feature and time.
WITH docs AS (
    SELECT DISTINCT event_id AS doc_id,
           user_id || ' used ' || feature || ' at ' || strftime(timezone('UTC', "timestamp"), '%Y-%m-%dT%H:%M:%SZ') AS text
    FROM app_events
    WHERE user_id IS NOT NULL AND feature IS NOT NULL AND "timestamp" IS NOT NULL
)
SELECT * FROM docs
