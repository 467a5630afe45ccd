-- Exits, speeding and the fastest vehicle of each hour.
WITH reports AS (
    SELECT *, floor(time_s / 3600)::BIGINT * 3600 AS hour_start FROM position_reports
),
hours AS (
    SELECT hour_start, count(*) AS n_reports, count(*) FILTER (lane = 4) AS n_exit_reports,
           count(*) FILTER (dir = 0 AND seg BETWEEN 20 AND 45 AND spd > 80) AS n_speeding,
           count(DISTINCT vid) FILTER (seg = 50 AND spd IS NOT NULL) AS n_segment_vehicles
    FROM reports
    GROUP BY hour_start
),
fastest AS (
    SELECT hour_start, vid AS fastest_vid, (sum(spd) // count(*))::BIGINT AS fastest_avg_speed
    FROM reports
    WHERE seg = 50 AND vid IS NOT NULL AND spd IS NOT NULL
    GROUP BY hour_start, vid
    QUALIFY row_number() OVER (
        PARTITION BY hour_start ORDER BY fastest_avg_speed DESC, arg_min(time_s, seq), vid
    ) = 1
)
SELECT * FROM hours LEFT JOIN fastest USING (hour_start)
