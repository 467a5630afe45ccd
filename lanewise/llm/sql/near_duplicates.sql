-- Compares every two documents that share a shingle, with no hashes, bands or pruning.
WITH RECURSIVE
lowered AS (
    SELECT doc_id,
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
worded AS (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM lowered),
windows AS (
    SELECT doc_id, place, n_words,
           string_agg(word, ' ') OVER (
               PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
           ) AS shingle
    FROM (
        SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place,
               len(words) AS n_words
        FROM worded
    )
),
shingles AS (SELECT DISTINCT doc_id, shingle FROM windows WHERE place = 0 OR place + 5 <= n_words),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
),
shared AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n_shared
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT a, b
    FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * n_shared >= 85 * (x.n_shingles + y.n_shingles - n_shared)
),
reached (doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
