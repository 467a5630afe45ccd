-- Each vehicle's newest report.
SELECT vid, seq, time_s, spd, xway, lane, dir, seg, pos,
       count(*) OVER (PARTITION BY vid) AS n_reports
FROM position_reports
WHERE vid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY vid ORDER BY time_s DESC, seq DESC) = 1
