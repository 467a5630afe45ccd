-- Pairs of vehicles whose stops at one spot share a second.
WITH standing AS (
    SELECT DISTINCT vid, xway, dir, lane, pos, time_s
    FROM position_reports
    WHERE spd = 0 AND lane BETWEEN 1 AND 3 AND COLUMNS(['vid', 'xway', 'dir', 'pos']) IS NOT NULL
),
marked AS (
    SELECT *, time_s::BIGINT - lag(time_s) OVER w <= 90 AS continues
    FROM standing
    WINDOW w AS (PARTITION BY vid, xway, dir, lane, pos ORDER BY time_s)
),
numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER w AS run
    FROM marked
    WINDOW w AS (PARTITION BY vid, xway, dir, lane, pos ORDER BY time_s)
),
stops AS (
    SELECT vid, xway, dir, lane, pos, run, min(time_s) AS began, max(time_s) AS ended
    FROM numbered
    GROUP BY ALL
    HAVING count(*) >= 4
)
SELECT xway, dir, lane, pos, a.vid AS vid_a, b.vid AS vid_b,
       greatest(a.began, b.began) AS start_time, least(a.ended, b.ended) AS end_time
FROM stops a JOIN stops b USING (xway, dir, lane, pos)
WHERE a.vid < b.vid AND start_time <= end_time
