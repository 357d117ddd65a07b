-- Brute force: squared distance from every query to every sentence, three nearest.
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
),
qtf AS (
    SELECT query_id, term, count(*) AS tf
    FROM (SELECT query_id, unnest(regexp_extract_all(lower(query_text), '[\p{L}\p{Nd}_]{2,}')) AS term FROM search_queries)
    GROUP BY ALL
),
qraw AS (SELECT q.query_id, q.term, q.tf * t.idf AS w FROM qtf q JOIN terms t USING (term)),
qw AS (SELECT query_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY query_id)) AS qweight FROM qraw),
qn AS (SELECT s.query_id, coalesce(sum(qw.qweight * qw.qweight), 0.0) AS qn2
       FROM search_queries s LEFT JOIN qw ON qw.query_id = s.query_id GROUP BY s.query_id),
dn AS (SELECT d.doc_id, coalesce(sum(p.weight * p.weight), 0.0) AS dn2
       FROM docs d LEFT JOIN postings p ON p.doc_id = d.doc_id GROUP BY d.doc_id),
dots AS (SELECT qw.query_id, p.doc_id, sum(qw.qweight * p.weight) AS dot FROM qw JOIN postings p USING (term) GROUP BY ALL),
dist AS (
    SELECT qn.query_id, dn.doc_id, greatest(qn.qn2 + dn.dn2 - 2 * coalesce(dots.dot, 0.0), 0.0) AS squared_distance
    FROM qn CROSS JOIN dn LEFT JOIN dots ON dots.query_id = qn.query_id AND dots.doc_id = dn.doc_id
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(squared_distance, 9), doc_id) AS rank FROM dist
)
SELECT r.query_id, CAST(r.rank AS INTEGER) AS rank, r.doc_id, d.text, r.squared_distance
FROM ranked r JOIN docs d USING (doc_id)
WHERE r.rank <= 3
