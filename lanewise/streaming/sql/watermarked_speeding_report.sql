-- Speeding on the city approach per five minutes.
SELECT floor(time_s / 300)::BIGINT * 300 AS window_start, arg_min(time_s, seq) AS first_time,
       arg_min_null(xway, seq) AS xway, count(*) AS n_reports,
       '[' || string_agg(vid::VARCHAR, '-' ORDER BY seq) || ']' AS vids
FROM position_reports
WHERE dir = 0 AND seg BETWEEN 20 AND 45 AND spd > 80 AND vid IS NOT NULL
GROUP BY window_start
