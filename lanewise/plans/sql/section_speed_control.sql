-- Passes of a mile or more through the city approach at over 80 mph on average.
WITH kept AS (
    SELECT *
    FROM position_reports
    WHERE dir = 0 AND seg BETWEEN 20 AND 45 AND COLUMNS(['vid', 'xway', 'pos']) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vid, time_s ORDER BY seq) = 1
),
marked AS (
    SELECT *, time_s::BIGINT - lag(time_s) OVER w <= 120 AND xway = lag(xway) OVER w AS continues
    FROM kept
    WINDOW w AS (PARTITION BY vid ORDER BY time_s)
),
numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER w AS run
    FROM marked
    WINDOW w AS (PARTITION BY vid ORDER BY time_s)
),
passes AS (
    SELECT vid, min(time_s) AS start_time, max(time_s) AS end_time, xway,
           arg_max(pos, time_s)::BIGINT - arg_min(pos, time_s) AS distance_feet
    FROM numbered
    GROUP BY vid, run, xway
)
SELECT *, 15 * distance_feet / (22 * (end_time::BIGINT - start_time)) AS section_speed
FROM passes
WHERE distance_feet >= 5280 AND 15 * distance_feet > 80 * 22 * (end_time::BIGINT - start_time)
