-- Runs of two or more congested five-minute slots on one segment.
WITH cells AS (
    SELECT xway, dir, seg, floor(time_s / 300)::BIGINT AS slot, count(*) AS n, sum(spd) AS total
    FROM position_reports
    WHERE lane BETWEEN 1 AND 3 AND spd BETWEEN 0 AND 100
      AND COLUMNS(['xway', 'dir', 'seg']) IS NOT NULL
    GROUP BY ALL
    HAVING avg(spd) < 40
),
numbered AS (
    SELECT *, slot - row_number() OVER (PARTITION BY xway, dir, seg ORDER BY slot) AS run FROM cells
)
SELECT xway, dir, seg, min(slot) * 300 AS start_s, max(slot) * 300 + 300 AS end_s,
       sum(n)::BIGINT AS n_reports, sum(total) / sum(n) AS mean_speed, min(total / n) AS worst_speed
FROM numbered
GROUP BY xway, dir, seg, run
HAVING count(*) >= 2
