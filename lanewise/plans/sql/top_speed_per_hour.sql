-- Each hour's fastest report.
SELECT floor(time_s / 3600)::BIGINT * 3600 AS window_start, seq, vid, xway, spd
FROM position_reports
WHERE spd IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY window_start ORDER BY spd DESC, seq) = 1
