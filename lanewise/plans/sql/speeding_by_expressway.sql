-- Speeding on the city approach per expressway and five minutes.
SELECT xway, floor(time_s / 300)::BIGINT * 300 AS window_start, arg_min(time_s, seq) AS first_time,
       count(*) AS n_reports, count(DISTINCT vid) AS n_vehicles,
       '[' || string_agg(vid::VARCHAR, '-' ORDER BY seq) || ']' AS vids
FROM position_reports
WHERE dir = 0 AND seg BETWEEN 20 AND 45 AND spd > 80 AND vid IS NOT NULL AND xway IS NOT NULL
GROUP BY ALL
