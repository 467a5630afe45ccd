-- Exit-lane reports per expressway and hour.
SELECT floor(time_s / 3600)::BIGINT * 3600 AS window_start, arg_min(time_s, seq) AS first_time,
       xway, lane, count(*) AS n_reports
FROM position_reports
WHERE lane = 4 AND xway IS NOT NULL
GROUP BY ALL
