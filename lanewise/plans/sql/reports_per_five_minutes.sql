-- Reports per five minutes.
SELECT floor(time_s / 300)::BIGINT * 300 AS window_start, count(*) AS n_reports
FROM position_reports
GROUP BY ALL
