-- Reports and windows lost under each window length and allowance.
WITH arrivals AS (
    SELECT seq, vid, time_s,
           max(time_s) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS prev_max
    FROM position_reports
),
settings AS (
    SELECT window_s, unnest([0, 30, 120, 900, 3600, 21600]) AS allowance_s
    FROM (SELECT unnest([60, 300, 3600]) AS window_s)
),
judged AS (
    SELECT window_s, allowance_s, floor(time_s / window_s) AS w,
           prev_max >= (w + 1) * window_s + allowance_s AS lost
    FROM settings LEFT JOIN arrivals ON true
)
SELECT window_s, allowance_s, count(*) FILTER (lost) AS n_lost, count(DISTINCT w) AS n_windows,
       count(DISTINCT w) FILTER (lost) AS n_windows_hit
FROM judged
GROUP BY window_s, allowance_s
