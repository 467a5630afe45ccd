-- The complete lines as typed reports.
WITH parsed AS (
    SELECT seq,
           TRY_CAST(regexp_extract(f[1], '^[+-]?[0-9]+$') AS INTEGER) AS time_s,
           TRY_CAST(regexp_extract(f[2], '^[+-]?[0-9]+$') AS INTEGER) AS vid,
           TRY_CAST(regexp_extract(f[3], '^[+-]?[0-9]+$') AS INTEGER) AS spd,
           TRY_CAST(regexp_extract(f[4], '^[+-]?[0-9]+$') AS INTEGER) AS xway,
           TRY_CAST(regexp_extract(f[5], '^[+-]?[0-9]+$') AS INTEGER) AS lane,
           TRY_CAST(regexp_extract(f[6], '^[+-]?[0-9]+$') AS INTEGER) AS dir,
           TRY_CAST(regexp_extract(f[7], '^[+-]?[0-9]+$') AS INTEGER) AS seg,
           TRY_CAST(regexp_extract(f[8], '^[+-]?[0-9]+$') AS INTEGER) AS pos
    FROM (SELECT *, string_split(line, ',') AS f FROM report_lines)
)
SELECT *, make_timestamp(time_s::BIGINT * 1000000) AS event_time,
       floor(time_s / 3600)::BIGINT * 3600 AS hour_start
FROM parsed
WHERE COLUMNS(* EXCLUDE (pos)) IS NOT NULL
