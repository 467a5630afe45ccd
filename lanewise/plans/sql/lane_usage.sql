-- Hourly reports and speeds of each carriageway by lane.
SELECT xway, dir, floor(time_s / 3600)::BIGINT * 3600 AS hour_start,
       count(*) FILTER (lane = 0) AS n_entry,
       count(*) FILTER (lane = 1) AS n_lane_1,
       count(*) FILTER (lane = 2) AS n_lane_2,
       count(*) FILTER (lane = 3) AS n_lane_3,
       count(*) FILTER (lane = 4) AS n_exit,
       count(*) FILTER (lane IS NULL OR lane NOT BETWEEN 0 AND 4) AS n_other,
       (sum(speed) FILTER (lane = 1) // count(speed) FILTER (lane = 1))::BIGINT AS speed_lane_1,
       (sum(speed) FILTER (lane = 2) // count(speed) FILTER (lane = 2))::BIGINT AS speed_lane_2,
       (sum(speed) FILTER (lane = 3) // count(speed) FILTER (lane = 3))::BIGINT AS speed_lane_3
FROM (SELECT *, CASE WHEN spd BETWEEN 0 AND 100 THEN spd END AS speed FROM position_reports)
WHERE xway IS NOT NULL AND dir IS NOT NULL
GROUP BY ALL
