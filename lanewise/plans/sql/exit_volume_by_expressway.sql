-- Hourly exits per expressway and their change from the hour before.
WITH hours AS (
    SELECT xway, floor(time_s / 3600)::BIGINT * 3600 AS hour_start,
           arg_min(time_s, seq) AS first_time, count(*) AS n_reports,
           count(DISTINCT vid) AS n_vehicles
    FROM position_reports
    WHERE lane = 4 AND xway IS NOT NULL
    GROUP BY ALL
)
SELECT h.*, h.n_reports - coalesce(b.n_reports, 0) AS hourly_change
FROM hours h LEFT JOIN hours b ON b.xway = h.xway AND b.hour_start = h.hour_start - 3600
