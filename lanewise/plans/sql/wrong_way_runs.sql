-- Three or more consecutive steps against the direction of the carriageway.
WITH kept AS (
    SELECT *
    FROM position_reports
    WHERE dir IN (0, 1) AND COLUMNS(['vid', 'xway', 'pos']) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vid, time_s ORDER BY seq) = 1
),
marked AS (
    SELECT *, time_s::BIGINT - lag(time_s) OVER w <= 60 AND [xway, dir] = lag([xway, dir]) OVER w
              AND if(dir = 0, pos < lag(pos) OVER w, pos > lag(pos) OVER w) AS continues
    FROM kept
    WINDOW w AS (PARTITION BY vid ORDER BY time_s)
),
numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER w AS run
    FROM marked
    WINDOW w AS (PARTITION BY vid ORDER BY time_s)
)
SELECT vid, min(time_s) AS start_time, max(time_s) AS end_time, xway, dir, count(*) - 1 AS n_steps,
       max(pos)::BIGINT - min(pos) AS distance_feet
FROM numbered
GROUP BY vid, run, xway, dir
HAVING n_steps >= 3
