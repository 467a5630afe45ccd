-- Lists every run of up to three lines, with no hashes or winnowing. Longer runs consist of those.
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts)))::int AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
),
filled AS (
    SELECT doc_id, number,
           regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content,
           len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS n_words,
           row_number() OVER (PARTITION BY doc_id ORDER BY number) AS place
    FROM lines
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
),
members AS (
    SELECT *, place - unnest(range(n_lines)) AS first_place
    FROM (SELECT *, unnest([1, 2, 3]) AS n_lines FROM filled)
),
runs AS (
    SELECT doc_id, min(number) AS first_line, max(number) AS last_line,
           string_agg(content, chr(10) ORDER BY number) AS content
    FROM members
    GROUP BY doc_id, first_place, n_lines
    HAVING count(*) = n_lines AND (n_lines = 3 OR sum(n_words) >= 50)
),
repeats AS (
    SELECT doc_id, first_line, last_line, min(doc_id) OVER (PARTITION BY content) AS source_id
    FROM runs
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, first_line) > 1
),
deleted AS (
    SELECT doc_id, source_id, unnest(range(first_line, last_line + 1))::int AS number FROM repeats
),
deletions AS (
    SELECT doc_id, list_sort(list(DISTINCT number)) AS numbers,
           list_sort(list(DISTINCT source_id)) AS source_ids
    FROM deleted
    GROUP BY doc_id
),
remaining AS (
    SELECT doc_id, string_agg(line, chr(10) ORDER BY number) AS rest
    FROM lines ANTI JOIN deleted USING (doc_id, number)
    GROUP BY doc_id
)
SELECT doc_id, CASE WHEN text IS NOT NULL THEN coalesce(rest, '') END AS text,
       coalesce(numbers, []) AS deleted_lines, coalesce(source_ids, []) AS copied_from
FROM documents LEFT JOIN remaining USING (doc_id) LEFT JOIN deletions USING (doc_id)
