-- Each vehicle's reports on an expressway cut at gaps of over five minutes.
WITH placed AS (
    SELECT * FROM position_reports WHERE vid IS NOT NULL AND xway IS NOT NULL
),
marked AS (
    SELECT *, time_s::BIGINT - lag(time_s) OVER w <= 300 AS continues
    FROM placed
    WINDOW w AS (PARTITION BY vid, xway ORDER BY time_s)
),
numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER w AS run
    FROM marked
    WINDOW w AS (PARTITION BY vid, xway ORDER BY time_s)
)
SELECT vid, xway, min(time_s) AS start_time, max(time_s) AS end_time, count(*) AS n_reports,
       max(spd) AS top_speed
FROM numbered
GROUP BY vid, xway, run
