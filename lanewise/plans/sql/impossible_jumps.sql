-- Vehicle ids with steps of over 220 feet per second.
WITH steps AS (
    SELECT vid, time_s, abs(pos::BIGINT - lag(pos) OVER w) AS feet,
           feet > 220 * (time_s::BIGINT - lag(time_s) OVER w) AS jump
    FROM position_reports
    WHERE COLUMNS(['vid', 'xway', 'pos']) IS NOT NULL
    WINDOW w AS (PARTITION BY vid ORDER BY time_s, seq)
    QUALIFY xway = lag(xway) OVER w
)
SELECT vid, count(*) AS n_steps, count(*) FILTER (jump) AS n_jumps,
       min(time_s) FILTER (jump) AS first_jump_time, max(feet) FILTER (jump) AS max_jump_feet
FROM steps
GROUP BY vid
HAVING n_jumps > 0
