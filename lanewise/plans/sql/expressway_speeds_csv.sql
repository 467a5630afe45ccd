-- City-centre vehicle averages per expressway and hour, and the highest of each.
WITH averages AS (
    SELECT floor(time_s / 3600)::BIGINT * 3600 AS window_start, xway, vid,
           (sum(spd) // count(*))::BIGINT AS avg_speed, arg_min(time_s, seq) AS first_time
    FROM position_reports
    WHERE seg = 50 AND COLUMNS(['vid', 'spd', 'xway']) IS NOT NULL
    GROUP BY ALL
)
SELECT 'average' AS result, * EXCLUDE (first_time) FROM averages
UNION ALL
SELECT 'fastest', * EXCLUDE (first_time) FROM averages
QUALIFY row_number() OVER (
    PARTITION BY window_start, xway ORDER BY avg_speed DESC, first_time, vid
) = 1
