-- Complete reports as feed lines, numbered by arrival within their hour.
SELECT floor(time_s / 3600)::BIGINT * 3600 AS hour_start,
       row_number() OVER (PARTITION BY hour_start ORDER BY seq) AS line_no,
       concat_ws(',', time_s, vid, spd, xway, lane, dir, seg, coalesce(pos::VARCHAR, '')) AS line
FROM position_reports
WHERE COLUMNS(* EXCLUDE (pos)) IS NOT NULL
