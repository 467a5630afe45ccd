-- Accepted and rejected lines per file.
WITH parsed AS (
    SELECT file_name,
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
    SELECT *, list_count([time_s, vid, spd, xway, lane, dir, seg]) = 7 AS ok FROM parsed
)
SELECT file_name, count(*) FILTER (ok) AS n_accepted, count(*) FILTER (NOT ok) AS n_rejected,
       min(time_s) FILTER (ok) AS min_time, max(time_s) FILTER (ok) AS max_time
FROM judged
GROUP BY file_name
