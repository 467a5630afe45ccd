-- Passages from each entry ramp to each exit ramp.
WITH passages AS (
    SELECT vid, xway, dir, seg AS entry_seg, lead(seg) OVER w AS exit_seg,
           lead(time_s) OVER w - time_s::BIGINT AS duration_s
    FROM position_reports
    WHERE lane IN (0, 4) AND COLUMNS(['vid', 'xway', 'dir', 'seg']) IS NOT NULL
    WINDOW w AS (PARTITION BY vid ORDER BY time_s, seq)
    QUALIFY lane = 0 AND lead([lane, xway, dir]) OVER w = [4, xway, dir]
        AND duration_s BETWEEN 1 AND 7200
)
SELECT xway, dir, entry_seg, exit_seg, count(*) AS n_passages, count(DISTINCT vid) AS n_vehicles,
       min(duration_s) AS min_duration_s, avg(duration_s) AS mean_duration_s
FROM passages
GROUP BY ALL
