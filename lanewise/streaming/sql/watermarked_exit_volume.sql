-- Exit-lane reports of every hour but the newest.
SELECT floor(time_s / 3600)::BIGINT * 3600 AS window_start, arg_min(time_s, seq) AS first_time,
       arg_min_null(xway, seq) AS xway, 4 AS lane, count(*) AS n_reports
FROM position_reports
WHERE lane = 4
GROUP BY window_start
QUALIFY window_start < max(window_start) OVER ()
