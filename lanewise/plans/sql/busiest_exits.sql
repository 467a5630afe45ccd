-- Each day's ten busiest exit ramps.
WITH ramps AS (
    SELECT floor(time_s / 86400)::BIGINT * 86400 AS day_start, xway, dir, seg,
           count(*) AS n_reports, count(DISTINCT vid) AS n_vehicles
    FROM position_reports
    WHERE lane = 4 AND COLUMNS(['xway', 'dir', 'seg']) IS NOT NULL
    GROUP BY ALL
)
SELECT day_start, (row_number() OVER w)::INTEGER AS place, xway, dir, seg, n_reports, n_vehicles,
       n_reports / sum(n_reports) OVER (PARTITION BY day_start) AS share
FROM ramps
WINDOW w AS (PARTITION BY day_start ORDER BY n_reports DESC, xway, dir, seg)
QUALIFY place <= 10
