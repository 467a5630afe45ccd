-- Segment hours at under half the speed of the same hour on other days.
WITH hours AS (
    SELECT xway, dir, seg, floor(time_s / 3600)::BIGINT * 3600 AS hour_start, count(*) AS n,
           sum(spd) AS total
    FROM position_reports
    WHERE lane BETWEEN 1 AND 3 AND spd BETWEEN 0 AND 100
      AND COLUMNS(['xway', 'dir', 'seg']) IS NOT NULL
    GROUP BY ALL
)
SELECT xway, dir, seg, h.hour_start, h.n AS n_reports, h.total / h.n AS mean_speed,
       sum(o.n)::BIGINT AS n_baseline, sum(o.total) / sum(o.n) AS usual_speed
FROM hours h JOIN hours o USING (xway, dir, seg)
WHERE o.hour_start <> h.hour_start AND (o.hour_start - h.hour_start) % 86400 = 0
GROUP BY xway, dir, seg, h.hour_start, h.n, h.total
HAVING h.n >= 2 AND sum(o.n) >= 2 AND 2 * h.total * sum(o.n) < sum(o.total) * h.n
