-- Volume and speed per segment and five minutes, with resent reports counted once.
WITH reports AS (
    SELECT DISTINCT time_s, vid, spd, xway, dir, seg
    FROM position_reports
    WHERE spd BETWEEN 0 AND 100 AND COLUMNS(['vid', 'xway', 'dir', 'seg']) IS NOT NULL
),
per_vehicle AS (
    SELECT xway, dir, seg, floor(time_s / 300)::BIGINT * 300 AS slot_start, vid, count(*) AS n,
           min(spd) AS low, max(spd) AS high, avg(spd) AS speed
    FROM reports
    GROUP BY ALL
)
SELECT xway, dir, seg, slot_start, sum(n)::BIGINT AS n_reports, count(*) AS n_vehicles,
       min(low) AS min_speed, max(high) AS max_speed, avg(speed) AS mean_speed
FROM per_vehicle
GROUP BY ALL
