-- Average speed per segment in five-minute windows that start every minute.
WITH windowed AS (
    SELECT *, (floor(time_s / 60)::BIGINT - unnest(range(5))) * 60 AS window_start
    FROM position_reports
    WHERE lane BETWEEN 1 AND 3 AND spd BETWEEN 0 AND 100
      AND COLUMNS(['xway', 'dir', 'seg']) IS NOT NULL
)
SELECT xway, dir, seg, window_start, count(*) AS n_reports,
       (sum(spd) // count(*))::BIGINT AS avg_speed
FROM windowed
GROUP BY ALL
