-- Hourly traffic of each expressway by registered class.
WITH register AS (
    SELECT DISTINCT vid, translate(
        trim(vehicle_class, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS declared
    FROM vehicles
)
SELECT xway, floor(time_s / 3600)::BIGINT * 3600 AS hour_start,
       CASE WHEN register.vid IS NULL THEN 'unregistered'
            ELSE coalesce(nullif(declared, ''), 'unknown') END AS vehicle_class,
       count(*) AS n_reports, count(DISTINCT r.vid) AS n_vehicles,
       count(*) FILTER (spd > 80) AS n_speeding
FROM position_reports r LEFT JOIN register ON register.vid = r.vid
WHERE r.vid IS NOT NULL AND xway IS NOT NULL
GROUP BY ALL
