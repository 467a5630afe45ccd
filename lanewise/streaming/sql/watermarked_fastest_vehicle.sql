-- Each hour's highest vehicle average in the city centre.
SELECT floor(time_s / 3600)::BIGINT * 3600 AS window_start, vid, arg_min_null(xway, seq) AS xway,
       (sum(spd) // count(*))::BIGINT AS avg_speed
FROM position_reports
WHERE seg = 50 AND vid IS NOT NULL AND spd IS NOT NULL
GROUP BY window_start, vid
QUALIFY row_number() OVER (
    PARTITION BY window_start ORDER BY avg_speed DESC, arg_min(time_s, seq), vid
) = 1
