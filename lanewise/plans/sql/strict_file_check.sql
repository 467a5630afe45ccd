-- Bad lines per file and job.
WITH parsed AS (
    SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY seq) AS line_no,
           TRY_CAST(regexp_extract(f[1], '^[+-]?[0-9]+$') AS INTEGER) AS time_s,
           TRY_CAST(regexp_extract(f[2], '^[+-]?[0-9]+$') AS INTEGER) AS vid,
           TRY_CAST(regexp_extract(f[3], '^[+-]?[0-9]+$') AS INTEGER) AS spd,
           TRY_CAST(regexp_extract(f[4], '^[+-]?[0-9]+$') AS INTEGER) AS xway,
           TRY_CAST(regexp_extract(f[5], '^[+-]?[0-9]+$') AS INTEGER) AS lane,
           TRY_CAST(regexp_extract(f[6], '^[+-]?[0-9]+$') AS INTEGER) AS dir,
           TRY_CAST(regexp_extract(f[7], '^[+-]?[0-9]+$') AS INTEGER) AS seg
    FROM (SELECT *, string_split(line, ',') AS f FROM report_lines)
),
judged AS (
    SELECT *, 'exit' AS job, list_count([time_s, xway, lane]) < 3 AS bad FROM parsed
    UNION ALL
    SELECT *, 'speeding', list_count([time_s, vid, spd, xway, dir, seg]) < 6 FROM parsed
    UNION ALL
    SELECT *, 'average', list_count([time_s, vid, spd, xway, seg]) < 5 FROM parsed
)
SELECT file_name, job, count(*) AS n_lines, count(*) FILTER (bad) AS n_bad,
       min(line_no) FILTER (bad) AS first_bad_line_no, NOT bool_or(bad) AS passes
FROM judged
GROUP BY file_name, job
