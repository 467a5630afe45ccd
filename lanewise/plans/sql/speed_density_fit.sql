-- The least-squares line of a segment's mean speed on its reports per five minutes.
WITH points AS (
    SELECT xway, dir, seg, floor(time_s / 300) AS slot, count(*) AS x, avg(spd) AS y
    FROM position_reports
    WHERE lane BETWEEN 1 AND 3 AND spd BETWEEN 0 AND 100
      AND COLUMNS(['xway', 'dir', 'seg']) IS NOT NULL
    GROUP BY ALL
)
SELECT xway, dir, seg, count(*) AS n_slots, regr_intercept(y, x) AS free_speed,
       regr_slope(y, x) AS slope
FROM points
GROUP BY ALL
HAVING count(*) >= 5 AND count(DISTINCT x) >= 2
