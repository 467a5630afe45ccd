-- Speeding against posted limits by district and hour of the day.
SELECT coalesce(district, 'unknown') AS district,
       (floor(time_s / 3600)::INTEGER % 24 + 24) % 24 AS hour_of_day, count(*) AS n_reports,
       count(*) FILTER (spd > speed_limit) AS n_over,
       count(DISTINCT vid) FILTER (spd > speed_limit) AS n_vehicles_over,
       avg(spd::BIGINT - speed_limit) FILTER (spd > speed_limit) AS mean_excess
FROM position_reports JOIN road_segments USING (xway, dir, seg)
WHERE spd BETWEEN 0 AND 100 AND speed_limit IS NOT NULL
GROUP BY 1, 2
