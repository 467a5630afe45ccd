-- The measurements, the bit of each rule, and the verdicts of the first and the current policy.
WITH parsed AS (
    SELECT doc_id, text, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
           list_filter(
               string_split(text, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')
           ) AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
),
phrases AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER five AS phrase
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM parsed)
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER five = 5
),
repeated AS (FROM phrases QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT word_place) AS n_covered
    FROM (SELECT doc_id, unnest(range(place, place + 5)) AS word_place FROM repeated)
    GROUP BY doc_id
),
measured AS (
    SELECT doc_id,
           len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n_covered, 0) AS n_repeat_words,
           len(list_distinct(words)) AS n_distinct_words,
           len(lines) AS n_lines,
           len(list_filter(lines, lambda line:
               regexp_matches(line, '^[\x20\x09-\x0D]*[-*•][\x20\x09-\x0D]'))) AS n_bullet_lines,
           len(list_filter(lines, lambda line:
               regexp_matches(line, '(\.\.\.|…) *$'))) AS n_ellipsis_lines,
           len(regexp_extract_all(text, '[^\pL\pM\x20\x09-\x0D]')) AS n_non_letters,
           len(regexp_extract_all(text, '\p{Lu}')) AS n_capitals,
           -- Common English insults.
           len(list_filter(regexp_extract_all(lower(text), '[\pL\pM\p{Nd}\p{Pc}]+'), lambda word:
               word IN ('bastard', 'clown', 'cretin', 'disgusting', 'dumb', 'idiot', 'imbecile',
                        'jerk', 'loser', 'moron', 'pathetic', 'scum', 'stupid', 'trash', 'worthless')
           )) AS n_blocked_words
    FROM parsed LEFT JOIN covered USING (doc_id)
),
ledger AS (
    SELECT *,
           (n_words < 10)::bigint
           + 2 * (100 * n_repeat_words > 20 * n_words)::int
           + 4 * (100 * n_symbols > 10 * n_words)::int
           + 8 * (100 * n_dup_lines > 30 * n_lines)::int
           + 16 * (word_chars < 3 * n_words OR word_chars > 10 * n_words)::int
           + 32 * (100 * n_non_letters > 40 * word_chars)::int
           + 64 * (2 * n_capitals > word_chars - n_non_letters)::int
           + 128 * (n_distinct_words * n_distinct_words < n_words)::int
           + 256 * (100 * n_bullet_lines > 90 * n_lines)::int
           + 512 * (100 * n_ellipsis_lines > 30 * n_lines)::int
           + 1024 * (n_blocked_words >= 2 AND 200 * n_blocked_words >= n_words)::int AS failure_bits
    FROM measured
)
SELECT *, (failure_bits & (1 + 2)) <> 0 AS base_failed,
       (failure_bits & (1 + 2 + 4 + 64 + 128 + 1024)) = 0
       AND bit_count(failure_bits & (8 + 16 + 32 + 256 + 512)) <= 1 AS kept
FROM ledger
