-- The matches of each live report and window: how many came out of order, were counted, or were
-- dropped because a match of a later window had arrived before them.
WITH matches AS (
    SELECT 'exit' AS job, 3600 AS window_s, seq, time_s FROM position_reports WHERE lane = 4
    UNION ALL
    SELECT 'speeding', 300, seq, time_s FROM position_reports
    WHERE dir = 0 AND seg BETWEEN 20 AND 45 AND spd > 80
    UNION ALL
    SELECT 'average', 3600, seq, time_s FROM position_reports
    WHERE seg = 50 AND vid IS NOT NULL AND spd IS NOT NULL
),
judged AS (
    SELECT *, floor(time_s / window_s)::BIGINT * window_s AS window_start,
           max(time_s) OVER (PARTITION BY job ORDER BY seq) AS newest
    FROM matches
)
SELECT job, window_start, count(*) AS n_reports,
       count(*) FILTER (time_s < newest) AS n_out_of_order,
       count(*) FILTER (newest < window_start + window_s) AS n_counted,
       count(*) FILTER (newest >= window_start + window_s) AS n_dropped
FROM judged
GROUP BY job, window_start
