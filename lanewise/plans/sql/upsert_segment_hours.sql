-- Hourly figures per expressway and segment over all deliveries.
SELECT xway, seg, floor(time_s / 3600)::BIGINT * 3600 AS hour_start,
       arg_min(time_s, seq) AS first_time, max(seq) AS last_seq, count(*) AS n_reports,
       count(*) FILTER (lane = 4) AS n_exit_reports, (sum(spd) // count(*))::BIGINT AS avg_speed
FROM position_reports
WHERE COLUMNS(['xway', 'seg', 'spd']) IS NOT NULL
GROUP BY ALL
