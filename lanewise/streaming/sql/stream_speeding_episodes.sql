-- Three or more reports in a row above 80 mph.
WITH kept AS (
    SELECT *
    FROM position_reports
    WHERE vid IS NOT NULL AND spd IS NOT NULL
    QUALIFY (time_s <= max(time_s) OVER (
        PARTITION BY vid ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )) IS NOT TRUE
),
marked AS (
    SELECT *, time_s::BIGINT - lag(time_s) OVER w <= 90
              AND spd > 80 AND lag(spd) OVER w > 80 AS continues
    FROM kept
    WINDOW w AS (PARTITION BY vid ORDER BY time_s)
),
numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER w AS run
    FROM marked
    WINDOW w AS (PARTITION BY vid ORDER BY time_s)
)
SELECT vid, min(time_s) AS start_time, max(time_s) AS end_time, count(*) AS n_reports,
       max(spd) AS top_speed, (sum(spd) // count(*))::BIGINT AS avg_speed
FROM numbered
GROUP BY vid, run
HAVING n_reports >= 3
