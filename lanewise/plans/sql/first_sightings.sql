-- Each vehicle's first report to arrive.
SELECT vid, time_s, xway, dir, seg
FROM position_reports
WHERE vid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY vid ORDER BY seq) = 1
