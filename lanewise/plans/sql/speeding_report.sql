-- Speeding on the city approach per five minutes.
WITH parsed AS (
    SELECT seq,
           TRY_CAST(regexp_extract(f[1], '^[+-]?[0-9]+$') AS INTEGER) AS time_s,
           TRY_CAST(regexp_extract(f[2], '^[+-]?[0-9]+$') AS INTEGER) AS vid,
           TRY_CAST(regexp_extract(f[3], '^[+-]?[0-9]+$') AS INTEGER) AS spd,
           TRY_CAST(regexp_extract(f[4], '^[+-]?[0-9]+$') AS INTEGER) AS xway,
           TRY_CAST(regexp_extract(f[6], '^[+-]?[0-9]+$') AS INTEGER) AS dir,
           TRY_CAST(regexp_extract(f[7], '^[+-]?[0-9]+$') AS INTEGER) AS seg
    FROM (SELECT *, string_split(line, ',') AS f FROM report_lines)
),
matches AS (
    SELECT *, floor(time_s / 300) AS w
    FROM parsed
    WHERE COLUMNS(*) IS NOT NULL AND dir = 0 AND seg BETWEEN 20 AND 45 AND spd > 80
)
SELECT arg_min(time_s, seq) AS first_time, arg_min(xway, seq) AS xway, count(*) AS n_reports,
       '[' || string_agg(vid::VARCHAR, '-' ORDER BY seq) || ']' AS vids
FROM matches
GROUP BY w
