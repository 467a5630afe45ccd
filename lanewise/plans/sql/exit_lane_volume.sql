-- Exit-lane reports per hour.
WITH parsed AS (
    SELECT seq,
           TRY_CAST(regexp_extract(f[1], '^[+-]?[0-9]+$') AS INTEGER) AS time_s,
           TRY_CAST(regexp_extract(f[4], '^[+-]?[0-9]+$') AS INTEGER) AS xway,
           TRY_CAST(regexp_extract(f[5], '^[+-]?[0-9]+$') AS INTEGER) AS lane
    FROM (SELECT *, string_split(line, ',') AS f FROM report_lines)
),
matches AS (
    SELECT *, floor(time_s / 3600) AS w
    FROM parsed
    WHERE COLUMNS(*) IS NOT NULL AND lane = 4
)
SELECT arg_min(time_s, seq) AS first_time, arg_min(xway, seq) AS xway,
       arg_min(lane, seq) AS lane, count(*) AS n_reports
FROM matches
GROUP BY w
