-- The first of each set of equal reports.
SELECT min(seq) AS seq, time_s, vid, spd, xway, lane, dir, seg, pos
FROM position_reports
GROUP BY ALL
