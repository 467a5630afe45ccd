-- Reports per vehicle and hour.
SELECT floor(time_s / 3600)::BIGINT * 3600 AS window_start, vid, count(*) AS n_reports
FROM position_reports
WHERE vid IS NOT NULL
GROUP BY ALL
