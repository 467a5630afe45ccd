-- Steps on the travel lanes per segment, with lane changes and hard braking.
WITH kept AS (
    SELECT *
    FROM position_reports
    WHERE spd BETWEEN 0 AND 100 AND COLUMNS(['vid', 'xway', 'lane', 'dir', 'seg']) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vid, time_s ORDER BY seq) = 1
),
steps AS (
    SELECT *, lag(lane) OVER w AS lane_before, lag(spd) OVER w AS spd_before
    FROM kept
    WINDOW w AS (PARTITION BY vid ORDER BY time_s)
    QUALIFY time_s::BIGINT - lag(time_s) OVER w <= 60 AND [xway, dir] = lag([xway, dir]) OVER w
)
SELECT xway, dir, seg, count(*) AS n_steps, count(*) FILTER (lane <> lane_before) AS n_lane_changes,
       count(*) FILTER (spd_before - spd >= 25) AS n_hard_brakes
FROM steps
WHERE lane BETWEEN 1 AND 3 AND lane_before BETWEEN 1 AND 3
GROUP BY ALL
