-- Reports that arrived after a newer one.
WITH arrivals AS (
    SELECT seq, vid, time_s,
           max(time_s) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS prev_max
    FROM position_reports
)
SELECT *, prev_max::BIGINT - time_s AS lag_s,
       floor(prev_max / 3600) > floor(time_s / 3600) AS is_late
FROM arrivals
WHERE time_s < prev_max
