-- Each hour's highest vehicle average in the city centre.
WITH parsed AS (
    SELECT seq,
           TRY_CAST(regexp_extract(f[1], '^[+-]?[0-9]+$') AS INTEGER) AS time_s,
           TRY_CAST(regexp_extract(f[2], '^[+-]?[0-9]+$') AS INTEGER) AS vid,
           TRY_CAST(regexp_extract(f[3], '^[+-]?[0-9]+$') AS INTEGER) AS spd,
           TRY_CAST(regexp_extract(f[4], '^[+-]?[0-9]+$') AS INTEGER) AS xway,
           TRY_CAST(regexp_extract(f[7], '^[+-]?[0-9]+$') AS INTEGER) AS seg
    FROM (SELECT *, string_split(line, ',') AS f FROM report_lines)
),
matches AS (
    SELECT *, floor(time_s / 3600) AS w
    FROM parsed
    WHERE COLUMNS(*) IS NOT NULL AND seg = 50
),
averages AS (
    SELECT w, vid, arg_min(time_s, seq) AS first_time, arg_min(xway, seq) AS xway,
           (sum(spd) // count(*))::BIGINT AS avg_speed
    FROM matches
    GROUP BY w, vid
)
SELECT vid, xway, avg_speed FROM averages
QUALIFY row_number() OVER (PARTITION BY w ORDER BY avg_speed DESC, first_time, vid) = 1
