-- Each vehicle's reports cut at gaps of over five minutes.
WITH kept AS (
    SELECT *
    FROM position_reports
    WHERE COLUMNS(['vid', 'spd', 'xway', 'lane', 'seg']) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vid, time_s ORDER BY seq) = 1
),
marked AS (
    SELECT *, time_s::BIGINT - lag(time_s) OVER w <= 300 AS continues
    FROM kept
    WINDOW w AS (PARTITION BY vid ORDER BY time_s)
),
numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER w AS run
    FROM marked
    WINDOW w AS (PARTITION BY vid ORDER BY time_s)
)
SELECT vid, min(time_s) AS start_time, max(time_s) AS end_time,
       arg_min(xway, time_s) AS start_xway, arg_min(seg, time_s) AS start_seg,
       arg_max(xway, time_s) AS end_xway, arg_max(seg, time_s) AS end_seg, count(*) AS n_reports,
       (sum(spd) // count(*))::BIGINT AS avg_speed,
       arg_min(lane, time_s) = 0 AND arg_max(lane, time_s) = 4 AS is_complete
FROM numbered
GROUP BY vid, run
