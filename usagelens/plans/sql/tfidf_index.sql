-- Smooth TF-IDF postings of the event sentences, unit length per document.
WITH docs AS (
    SELECT DISTINCT event_id AS doc_id,
           user_id || ' used ' || feature || ' at ' || strftime(timezone('UTC', "timestamp"), '%Y-%m-%dT%H:%M:%SZ') AS text
    FROM app_events
    WHERE user_id IS NOT NULL AND feature IS NOT NULL AND "timestamp" IS NOT NULL
),
tf AS (
    SELECT doc_id, term, count(*) AS tf
    FROM (SELECT doc_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{Nd}_]{2,}')) AS term FROM docs)
    GROUP BY ALL
),
n AS (SELECT count(*) AS n FROM docs),
terms AS (
    SELECT term, count(*) AS df, ln((1 + (SELECT n FROM n)) / (1.0 + count(*))) + 1 AS idf FROM tf GROUP BY term
),
raw AS (SELECT tf.doc_id, tf.term, tf.tf * terms.idf AS w FROM tf JOIN terms USING (term)),
postings AS (
    SELECT doc_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY doc_id)) AS weight FROM raw
)
SELECT doc_id, term, weight FROM postings
