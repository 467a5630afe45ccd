-- The three highest vehicle averages per expressway, segment and hour.
WITH averages AS (
    SELECT xway, seg, floor(time_s / 3600)::BIGINT * 3600 AS hour_start, vid,
           arg_min(time_s, seq) AS first_time, (sum(spd) // count(*))::BIGINT AS avg_speed
    FROM position_reports
    WHERE COLUMNS(['vid', 'spd', 'xway', 'seg']) IS NOT NULL
    GROUP BY ALL
)
SELECT xway, seg, hour_start, (row_number() OVER w)::INTEGER AS place, vid, avg_speed
FROM averages
WINDOW w AS (PARTITION BY xway, seg, hour_start ORDER BY avg_speed DESC, first_time, vid)
QUALIFY place <= 3
