-- Hourly vehicle averages on every segment.
SELECT seg, floor(time_s / 3600)::BIGINT * 3600 AS hour_start, vid,
       arg_min(time_s, seq) AS first_time, arg_min(xway, seq) AS xway, count(*) AS n_reports,
       (sum(spd) // count(*))::BIGINT AS avg_speed
FROM position_reports
WHERE COLUMNS(['vid', 'spd', 'xway', 'seg']) IS NOT NULL
GROUP BY ALL
